-- How often each known form of secret occurs in each document.
with matches as (
    select doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)', 2) as assigned,
           regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') as access_keys,
           regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') as hex_runs
    from documents
)
select doc_id,
       len(list_filter(assigned, lambda value: length(value) >= 6)) as n_assign,
       len(list_filter(access_keys, lambda value: length(value) >= 20)) as n_access,
       len(list_filter(hex_runs, lambda value: length(value) >= 24)) as n_hex
from matches
