-- The words of each document that lie in a window of a benchmark item, found by trying every window.
with texts as (
    select true as is_item, item_id as id, row_number() over () as row_no, text from benchmark
    union all
    select false, doc_id, doc_id, text from documents
), worded as (
    select is_item, id, row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
), places as (
    select is_item, id, row_no, unnest(words) as word, generate_subscripts(words, 1) as place from worded
), windows as (
    select is_item, id, place, list(word) over (
        partition by is_item, row_no order by place rows between current row and 9 following) as words
    from places
), wanted as (
    select id as item_id, words from windows where is_item and (len(words) = 10 or place = 1)
), offered as (
    select id as doc_id, place, words[:width] as words
    from windows, (select distinct len(words) as width from wanted)
    where not is_item
), hit_places as (
    select doc_id, item_id, unnest(range(place, place + len(words))) as place from offered join wanted using (words)
), hits as (
    select doc_id, count(distinct place) as n_hit, count(distinct item_id) as n_items,
           string_agg(distinct item_id::varchar, ',' order by item_id::varchar) as item_ids
    from hit_places
    group by doc_id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
       sha256(coalesce(item_ids, '')) as items_sha256, hits.n_hit is not null as contaminated
from worded left join hits on id = hits.doc_id
where not is_item
