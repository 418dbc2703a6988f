-- Differences in term shares between the sources of a language, and the terms that stand out.
with docs as (
  select row_number() over () as row, coalesce(lang, '') as lang, coalesce(source, '') as source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
  from documents),
words as (select row, lang, source, unnest(terms) as term from docs),
counts as (select lang, source, term, count(*) as n from words group by all),
kept as (select lang, term from words group by all having count(distinct row) >= 30),
kinds as (select lang, count(*) as v from kept group by all),
groups as (select distinct lang, source from docs),
cells as (
  select g.lang, g.source, k.term, coalesce(c.n, 0)::hugeint as n
  from groups g join kept k using (lang) left join counts c on c.lang = g.lang and c.source = g.source and c.term = k.term),
shares as (
  select lang, source, term, n, 1 + (1000000000::hugeint * (n + 5)) // (sum(n) over (partition by lang, source)::hugeint + 5 * v) as p,
         1 + (1000000000::hugeint * (sum(n) over (partition by lang, term)::hugeint + 5)) // (sum(n) over (partition by lang)::hugeint + 5 * v) as q
  from cells join kinds using (lang)),
pairs as (
  select a.lang, a.source, 'pair' as part, b.source as item,
         coalesce((select sum(abs(s.p - t.p)) from shares s join shares t using (lang, term)
                   where s.lang = a.lang and s.source = a.source and t.source = b.source), 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source),
found as (
  select * from pairs union all
  select lang, source, 'term', term, p - q from shares where n > 0 and p > q),
ranked as (select *, row_number() over (partition by lang, source, part order by value desc, item) as rank from found)
select lang, source, part, item, value::bigint as value, rank::int as rank from ranked where part = 'pair' or rank <= 50
