-- Each document's counts of words, symbols and repeats, and whether it is too short or too repetitive.
with texts as (
    select doc_id, coalesce(text, '') as text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents
), places as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts
), windows as (
    select doc_id, place,
           list(word) over (partition by doc_id order by place rows between current row and 7 following) as words
    from places
), repeated as (
    select doc_id, place from windows where len(words) = 8 qualify count(*) over (partition by doc_id, words) > 1
), covered as (
    select doc_id, count(distinct place + shift) as n_repeat_words from repeated, range(8) shifts(shift) group by doc_id
)
select doc_id,
       len(words) as n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
       len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(covered.n_repeat_words, 0) as n_repeat_words,
       len(words) < 20 or 100 * coalesce(covered.n_repeat_words, 0) > 30 * len(words) as base_failed
from texts left join covered using (doc_id)
