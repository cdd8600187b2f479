"""Test WARC round trips and Merkle audits using synthetic pages and deliberately corrupted files."""

import gzip
import hashlib
import random
import re
from datetime import datetime
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from demandtide import cli
from demandtide.catalog import discover_jobs
from demandtide.llm import jobs, warc
from demandtide.llm.fixity import (
    audit_replica,
    compare_roots,
    find_mismatched_records,
    build_merkle_trees,
)
from demandtide.llm.warc import hash_records, write_warc
from demandtide.runtime import create_small_df
from tests.llm.support import generate_text
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
FETCHED_AT = datetime(2024, 5, 6, 7, 8, 9)


def record(record_id, embedded=b""):
    block = (
        generate_text(record_id, 200).encode()
        + embedded
        + generate_text(-record_id, 200).encode()
    )
    return (
        b"WARC/1.0\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (record_id, len(block), block)
    )


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write_archive(folder, **files):
    folder.mkdir(parents=True)
    for name, records in files.items():
        (folder / f"{name}.warc").write_bytes(b"".join(records))
    return str(folder)


def test_warc_round_trip_preserves_page_bytes(spark, tmp_path):
    rows = [
        (1, "http://a.example/x y\r\n", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
        (2, None, None),
    ]
    rows += [(3, "", ""), (None, "u", generate_text(1, 50_000))]
    pages_df = create_small_df(spark, rows + rows[:1], PAGES_SCHEMA).withColumns(
        {"record": F.lit(1), "file": F.lit(1)}
    )
    folder = tmp_path / "new archive"
    locations = write_warc(pages_df.repartition(2), str(folder), FETCHED_AT).collect()

    blocks, digests = [], set()
    for page_id, file, offset, length in locations:
        member = (folder / file).read_bytes()[offset : offset + length]
        header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
        content_length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T07:08:09Z" in header
        )
        assert body[content_length:] == b"\r\n\r\n"
        blocks.append((page_id, body[:content_length].decode()))
        digests.add((file, offset, length, hashlib.sha256(member).hexdigest()))
    assert len(blocks) == 5 and dict(blocks) == {
        page_id: html or "" for page_id, _, html in rows
    }
    assert {row[:4] for row in hash_records(spark, str(folder)).collect()} == digests
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(folder), FETCHED_AT)


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, partial(gzip.compress, compresslevel=0)]
)
def test_parsed_records_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, pack
):
    monkeypatch.setattr(warc, "BUFFER_BYTES", 301)
    embedded_payloads = [
        b"",
        record(98) + gzip.compress(record(99)),
        b"WARC/1.1\r\nContent-Length: 5000\r\n\r\n",
        b"",
        b"",
    ]
    segments = [
        b"litter",
        *(pack(record(*args)) for args in enumerate(embedded_payloads)),
    ]
    write_archive(tmp_path / "crawl" / "day 1", a=segments)
    expected = [
        (
            "day 1/a.warc",
            offset,
            len(segment),
            hashlib.sha256(segment).hexdigest(),
            f"<urn:{i}>" if offset else None,
        )
        for i, (segment, offset) in enumerate(
            zip(segments, accumulate(map(len, segments), initial=0)), -1
        )
    ]
    for split_bytes in (6, 700, 10**6):
        assert (
            sorted(
                row[:5]
                for row in hash_records(
                    spark, f"{tmp_path}/crawl/", split_bytes
                ).collect()
            )
            == expected
        )


def test_audit_locates_each_type_of_corruption(spark, tmp_path):
    intact = [record(i) for i in range(60)]
    primary = write_archive(
        tmp_path / "primary",
        same=intact,
        flip=intact,
        cut=intact[:4],
        gap=intact[:4],
        head=intact[:3],
        lost=intact[:1],
    )
    replica = write_archive(
        tmp_path / "replica",
        same=intact,
        flip=[*intact[:40], flip_bit(intact[40], 500), *intact[41:]],
        cut=[*intact[:2], intact[2][:100]],
        gap=[intact[0], *intact[2:4]],
        head=[intact[0], flip_bit(intact[1], 0), intact[2]],
        new=intact[:1],
    )
    cli.main(
        ["replica_audit", primary, f"{tmp_path}/audit", "--replica", replica],
        discover_jobs([jobs]),
    )
    findings = spark.read.parquet(f"{tmp_path}/audit/replica_audit_result").collect()
    assert sorted(
        (row.file[:-5], int(row.record_id[5:-1]), row.finding) for row in findings
    ) == [
        ("cut", 2, "corrupt"),
        ("cut", 3, "missing"),
        ("flip", 40, "corrupt"),
        ("gap", 1, "missing"),
        ("gap", 2, "moved"),
        ("gap", 3, "moved"),
        ("head", 1, "corrupt"),
        ("lost", 0, "missing"),
        ("new", 0, "unexpected"),
    ]
    assert [row.offset for row in findings if row.file == "flip.warc"] == [
        sum(map(len, intact[:40]))
    ]


def test_audit_includes_hidden_files_and_attributes_corruption_to_enclosing_record(
    spark, tmp_path
):
    intact = [record(1), record(2, record(99)), record(3)]
    for side, records in (
        ("primary", intact),
        ("replica", [intact[0], flip_bit(intact[1], len(intact[1]) // 2), intact[2]]),
    ):
        write_archive(tmp_path / side / "_2024", **{"a": records, ".b": records})
    findings_df = audit_replica(
        spark, f"{tmp_path}/primary", f"{tmp_path}/replica"
    ).select("file", "record_id", "finding")
    assert sorted(findings_df.collect()) == [
        (f"_2024/{name}.warc", "<urn:2>", "corrupt") for name in (".b", "a")
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_long_header_is_not_truncated(spark, tmp_path, pack):
    url = "http://a.example/" + random.Random(1).randbytes(100_000).hex()
    long_record = record(1).replace(
        b"\r\n", b"\r\nWARC-Target-URI: %b\r\n" % url.encode(), 1
    )
    records_df = hash_records(
        spark, write_archive(tmp_path / "crawl", a=[pack(long_record), pack(record(2))])
    )
    assert sorted(records_df.select("record_id", "url").collect()) == [
        ("<urn:1>", url),
        ("<urn:2>", None),
    ]


def brute_force_diff(expected, actual):
    """Compare two record lists exhaustively and yield (finding, offset, actual offset) for each difference."""
    before, after = (
        dict(zip(accumulate(map(len, side), initial=0), side))
        for side in (expected, actual)
    )
    for offset, _ in before.items() & after.items():
        del before[offset], after[offset]
    for offset, content in list(before.items()):
        if matching_offsets := [
            actual_offset
            for actual_offset, candidate in after.items()
            if candidate == content
        ]:
            del before[offset], after[matching_offsets[0]]
            yield "moved", offset, matching_offsets[0]
    yield from (
        ("corrupt", offset, offset) if offset in after else ("missing", offset, None)
        for offset in before
    )
    yield from (("unexpected", None, offset) for offset in after.keys() - before.keys())


@pytest.mark.parametrize("pack", [bytes, partial(gzip.compress, mtime=0)])
def test_audit_matches_brute_force_on_random_corruption(spark, tmp_path, pack):
    rng = random.Random(2)
    pool = [pack(record(i, record(99) * (i % 2))) for i in range(12)]
    primary = {f"f{i}": rng.choices(pool, k=rng.randint(5, 90)) for i in range(30)}
    replica = {name: list(records) for name, records in primary.items()}
    for records in replica.values():
        for index in sorted(
            rng.sample(range(len(records)), rng.randrange(4)), reverse=True
        ):
            corrupted = flip_bit(
                records[index], len(records[index]) - rng.randint(9, 300)
            )
            records[index : index + 1] = rng.choice(
                [[], [corrupted], [corrupted], [records[index]] * 2, [rng.choice(pool)]]
            )
    findings_df = audit_replica(
        spark,
        write_archive(tmp_path / "primary", **primary),
        write_archive(tmp_path / "replica", **replica),
    )
    expected = [
        (f"{name}.warc", *finding)
        for name in primary
        for finding in brute_force_diff(primary[name], replica[name])
    ]
    assert_same_rows(
        findings_df.select("file", "finding", "offset", "actual_offset"), expected
    )


def test_merkle_traversal_only_descends_into_mismatched_nodes(spark, tmp_path):
    intact = [record(i) for i in range(60)]
    corrupted = [flip_bit(intact[0], 99), *intact[1:]]
    folders = write_archive(tmp_path / "primary", a=intact, b=intact), write_archive(
        tmp_path / "replica", a=intact, b=corrupted
    )
    expected_df, actual_df = (
        build_merkle_trees(hash_records(spark, folder)) for folder in folders
    )
    assert dict(
        compare_roots(expected_df, actual_df).select("file", "intact").collect()
    ) == {"a.warc": True, "b.warc": False}

    pruned_df = actual_df.filter("level > 0 or (file = 'b.warc' and offset < 65536)")
    assert find_mismatched_records(expected_df, pruned_df).select(
        "file", "offset"
    ).collect() == [("b.warc", 0)]
    assert find_mismatched_records(expected_df, expected_df).isEmpty()


def test_empty_table_writes_empty_archive_that_passes_audit(spark, tmp_path):
    assert write_warc(
        create_small_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/primary", FETCHED_AT
    ).isEmpty()
    assert audit_replica(
        spark, f"{tmp_path}/primary", write_archive(tmp_path / "replica", empty=[])
    ).isEmpty()
