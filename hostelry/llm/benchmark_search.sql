with t as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
), i as (
    select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
), tf as (
    select doc_id, term, count(*) as tf from t group by all
), doc as (
    select doc_id, cast(sum(tf) as bigint) as n from tf group by doc_id
), total as (
    select count(*) as docs, cast(sum(n) as bigint) as terms from doc
), weight as (
    select term, cast(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) as bigint) as w from tf, total group by term, docs
), score as (
    select item_id, doc_id, cast(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms)))) as bigint) as score
    from i join tf using (term) join weight using (term) join doc using (doc_id), total
    group by item_id, doc_id
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id) as rank, doc_id, score
from score where score > 0 qualify rank <= 20
