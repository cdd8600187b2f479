-- Each document's four-word shingles, the least id that links of 85% Jaccard similarity lead to, and its links.
with recursive said as (
    select
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from said
),
shingles as (
    select distinct
        doc_id,
        string_agg(word, ' ') over (partition by doc_id order by place rows between 0 preceding and 3 following)
            as shingle
    from placed
    qualify place <= greatest(n_words - 3, 1)
),
sets as (
    select *, count(*) over (partition by doc_id) as size from shingles
),
links as (
    select one.doc_id, other.doc_id as other_id
    from sets as one join sets as other on one.shingle = other.shingle and one.doc_id != other.doc_id
    group by one.doc_id, other.doc_id, one.size, other.size
    having 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached (doc_id, reached_id) as (
    select doc_id, doc_id from documents
    union
    select links.doc_id, reached_id from links join reached on links.other_id = reached.doc_id
)
select
    doc_id,
    (select count(*) from shingles where shingles.doc_id = reached.doc_id) as n_shingles,
    min(reached_id) as component_id,
    (select count(*) from links where links.doc_id = reached.doc_id) as n_links
from reached
group by doc_id
