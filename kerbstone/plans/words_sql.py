"""DuckDB SQL for the word queries."""

WORDS = "[lower(run) FOR run IN regexp_extract_all(text, '[A-Za-z0-9_]+')]"
WORD_OCCURRENCES = f"SELECT doc_id, unnest({WORDS}) AS word FROM documents"

TOP_WORDS = f"""
SELECT word, count(*) AS occurrences,
       (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS place
FROM ({WORD_OCCURRENCES}) GROUP BY word QUALIFY place <= 10"""

MOST_COMMON_WORD = f"""
SELECT doc_id, word, count(*) AS occurrences
FROM ({WORD_OCCURRENCES}) ANTI JOIN ({TOP_WORDS}) USING (word) GROUP BY doc_id, word
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, word) = 1"""

ANAGRAM_GROUPS = f"""
SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature,
       list(DISTINCT word ORDER BY word) AS words, count(DISTINCT word) AS word_count,
       count(*) AS occurrences
FROM ({WORD_OCCURRENCES}) GROUP BY signature"""

WORD_SEQUENCES = f"""
WITH uses AS (
  SELECT turn, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM (SELECT row_number() OVER () AS turn, {WORDS} AS words FROM conversations)),
stretches AS (
  SELECT word AS one, one || ' ' || lead(word) OVER in_order AS two,
         two || ' ' || lead(word, 2) OVER in_order AS three
  FROM uses WINDOW in_order AS (PARTITION BY turn ORDER BY place))
SELECT phrase, word_count, count(*) AS occurrences
FROM (SELECT unnest([one, two, three]) AS phrase, unnest([1, 2, 3]) AS word_count FROM stretches)
WHERE phrase IS NOT NULL GROUP BY ALL"""

VOCABULARY_UNION = f"""
SELECT word, len(word)::INT AS word_length, bool_or(is_document) AS in_documents,
       bool_or(NOT is_document) AS in_conversations,
       row_number() OVER (ORDER BY len(word), word) AS place
FROM (SELECT unnest({WORDS}) AS word, true AS is_document FROM documents
      UNION ALL SELECT unnest({WORDS}), false FROM conversations)
GROUP BY word"""
