-- Each document's size and its source's target: 150% of all words by the weights 5, 2, 1, at most twice the source.
with sizes as (
    select doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) as size from documents
), sources as (
    select source, sum(size)::bigint as source_size,
           [5, 2, 1][(row_number() over (order by source nulls last) - 1) % 3 + 1] as weight
    from sizes
    group by source
), levels as (
    -- The words per unit of weight if all sources before this one are at their cap. The greatest is the true one.
    select source, source_size, weight,
           (1.5::double * sum(source_size) over () - 2 * (sum(source_size) over so_far - source_size))
               / (sum(weight) over () - sum(weight) over so_far + weight) as level
    from sources
    window so_far as (order by source_size / weight, source rows unbounded preceding)
), targets as (
    select source, source_size, least(2 * source_size, weight * max(level) over ())::double as target from levels
)
select doc_id, size, source_size, target
from sizes join targets on sizes.source is not distinct from targets.source
