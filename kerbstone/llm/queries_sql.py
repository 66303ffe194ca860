"""Brute-force reference versions of the corpus queries expressible in plain DuckDB SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"

SUBSTRING_DEDUP = f"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER next_fifty AS passage FROM placed
  WINDOW next_fifty AS (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
  QUALIFY count(*) OVER next_fifty = 50),
repeated AS (
  SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
  FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

EXACT_SEARCH = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT asking.vec_id AS query_id, other.vec_id,
         list_dot_product(asking.steps, other.steps)::BIGINT AS score
  FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
  WHERE asking.vec_id % 50 = 0)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    {_WORD}) AS words
  FROM documents),
sets AS (
  SELECT doc_id, if(len(words) < 2, words, list_distinct(
    list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))) AS shingles
  FROM split),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
  SELECT one.doc_id, other.doc_id AS other_id
  FROM entries AS one JOIN entries AS other USING (shingle)
  GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reached AS (
  SELECT doc_id, doc_id AS other_id FROM sets
  UNION
  SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id,
       doc_id = min(other_id) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
  FROM documents),
counts AS (
  SELECT lang, words, count(*) AS f FROM (
    SELECT lang, unnest(flatten(
      [[words[i:i + more] FOR i IN range(1, len(words) - more + 1)] FOR more IN [0, 1, 2]])) words
    FROM pieces)
  GROUP BY ALL),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND f >= 10),
nested AS (
  SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3),
cuts AS (
  SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM candidates c
  ANTI JOIN nested ON nested.lang = c.lang AND nested.words = c.words AND 2 * nested.f >= c.f),
scored AS (
  SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
         (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
  FROM cuts
  JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
  JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000"""

INFILLED_TEXTS = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS units,
         [('0x' || sha256('7:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
  FROM documents),
cut AS (
  SELECT *, len(units) AS n, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS ends,
         CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
              WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn),
parts AS (
  SELECT *, coalesce(array_to_string(units[:ends[1]], ''), '') AS head,
         coalesce(array_to_string(units[ends[1] + 1:ends[2]], ''), '') AS middle,
         coalesce(array_to_string(units[ends[2] + 1:], ''), '') AS tail
  FROM cut)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts"""
