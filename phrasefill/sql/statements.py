"""Reference statements, one per query name, built from shared CTEs."""

from __future__ import annotations

# Distinct raw records, their tab-split fields, usable records and totals.
RECORDS_CTE = r"""
records AS (
  SELECT shard, rec_key, n, value FROM (
    SELECT *, row_number() OVER (PARTITION BY shard, rec_key ORDER BY value) AS rn
    FROM ngram_records) WHERE rn = 1),
classified AS (
  SELECT shard, rec_key, n, value,
         regexp_split_to_array(regexp_replace(value, '\t+$', ''), '\t+') AS f
  FROM records),
kept AS (
  SELECT shard, rec_key, n, f[1] AS ngram, TRY_CAST(f[2] AS INTEGER) AS year,
         CAST(f[3] AS BIGINT) AS count
  FROM classified WHERE value IS NOT NULL AND len(f) >= 3),
totals AS (SELECT n, ngram, sum(count)::BIGINT AS freq FROM kept GROUP BY n, ngram),
alpha AS (
  SELECT ngram, sum(freq)::BIGINT AS freq FROM totals
  WHERE regexp_full_match(ngram, '[A-z\s]+') GROUP BY ngram)
"""

# Well-formed lines of the sentence export, one row per id.
SENTENCES_CTE = r"""
sentences AS (
  SELECT DISTINCT
    CAST(regexp_extract(line, '^\((\d{2}):(\d+),(.*)\)$', 2, 's') AS BIGINT) AS sentence_id,
    regexp_extract(line, '^\((\d{2}):(\d+),(.*)\)$', 1, 's') AS salt,
    regexp_extract(line, '^\((\d{2}):(\d+),(.*)\)$', 3, 's') AS sentence
  FROM sentence_lines WHERE regexp_full_match(line, '\((\d{2}):(\d+),(.*)\)', 's'))
"""

# Tokens, n-gram windows, distinct postings and the join with the totals.
NGRAMS_CTE = r"""
toks AS (SELECT sentence_id, regexp_extract_all(sentence, '[A-Za-z0-9_]+') AS t FROM sentences),
occ AS (
  SELECT sentence_id, s.start::INTEGER AS start, k.n::INTEGER AS n,
         array_to_string(t[s.start + 1 : s.start + k.n], ' ') AS ngram
  FROM toks,
       LATERAL (SELECT unnest(generate_series(0, len(t) - 2)) AS start) s,
       LATERAL (SELECT unnest(generate_series(2, least(5, len(t) - s.start))) AS n) k
  WHERE len(t) >= 2),
postings AS (
  SELECT ngram, sentence_id, any_value(n) AS n, count(*) AS c FROM occ GROUP BY ngram, sentence_id),
joined AS (
  SELECT p.ngram, p.sentence_id, p.n, a.freq FROM postings p JOIN alpha a ON p.ngram = a.ngram),
weights AS (
  SELECT sentence_id, ngram,
         CASE WHEN freq > 2147483647 THEN 0.0::DOUBLE WHEN freq = 0 THEN 'inf'::DOUBLE
              ELSE 1.0::DOUBLE / freq END AS weight,
         CASE WHEN freq > 2147483647 THEN 0::BIGINT WHEN freq = 0 THEN NULL
              ELSE (1000000000000 // freq)::BIGINT END AS weight_e12
  FROM joined),
scores AS (
  SELECT sentence_id, sum(weight) AS score,
         CASE WHEN count(*) FILTER (WHERE weight_e12 IS NULL) > 0 THEN NULL
              ELSE sum(weight_e12)::BIGINT END AS score_e12,
         count(*)::INTEGER AS n_ngrams
  FROM weights GROUP BY sentence_id)
"""

# Candidate rows of joined n-grams, before and after collisions, and cells.
CANDIDATES_CTE = r"""
jng AS (
  SELECT ngram, any_value(freq) AS freq, count(*)::INTEGER AS n_sentences,
         list_sort(list(sentence_id)) AS ids
  FROM joined GROUP BY ngram),
expanded AS (
  SELECT ngram, (i - 1)::INTEGER AS blank_pos, w[i] AS candidate, freq, n_sentences, ids,
         array_to_string(list_transform(generate_series(1, len(w)),
             lambda j: CASE WHEN j = i THEN '_' ELSE w[j] END), ',') AS query_key
  FROM (SELECT *, regexp_split_to_array(ngram, '\s+') AS w FROM jng),
       LATERAL (SELECT unnest(generate_series(1, len(w))) AS i)),
resolved AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_key, candidate ORDER BY freq DESC, ngram) AS rk
    FROM expanded) WHERE rk = 1),
cells AS (
  SELECT lpad(CAST(('0x' || substr(md5(query_key), 1, 7))::BIGINT % 98 AS VARCHAR), 2, '0')
           || ':' || query_key AS row_key,
         query_key, 'a' AS family, candidate AS qualifier, freq, len(ids)::INTEGER AS n_ids,
         CAST(freq AS VARCHAR) || ',' || array_to_string(list_transform(ids,
           lambda x: lpad(CAST(('0x' || substr(md5(CAST(x AS VARCHAR)), 1, 7))::BIGINT % 70 AS VARCHAR), 2, '0')
                || ':' || CAST(x AS VARCHAR)), ',') AS value
  FROM resolved)
"""

# Newest store view, parsed.
STORE_CTE = r"""
latest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM store_cells GROUP BY row_key, family, qualifier),
parsed AS (
  SELECT row_key, family, qualifier, version, value,
         split_part(row_key, ':', 1) AS salt,
         substr(row_key, strpos(row_key, ':') + 1) AS query_key,
         TRY_CAST(split_part(value, ',', 1) AS BIGINT) AS freq,
         list_transform(string_split(value, ',')[2:],
                        lambda x: TRY_CAST(string_split(x, ':')[-1] AS BIGINT)) AS example_ids
  FROM latest),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_key ORDER BY freq DESC, qualifier)::INTEGER AS rank
  FROM parsed)
"""

# Distinct requests, validated.
REQUESTS_CTE = r"""
req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lookup_id ORDER BY arrived_at) AS rn
    FROM phrase_lookups) WHERE rn = 1),
rt AS (SELECT *, regexp_extract_all(phrase, '[A-Za-z0-9_]+') AS t FROM req),
rb AS (SELECT *, len(list_filter(t, lambda x: regexp_full_match(x, '_+'))) AS nb FROM rt),
checked AS (
  SELECT lookup_id, session, phrase, asked_at, arrived_at, picked_word,
         CASE WHEN phrase IS NULL THEN 'null' WHEN nb = 0 THEN 'no_blank'
              WHEN nb >= 2 THEN 'many_blanks' WHEN len(t) < 2 THEN 'too_short'
              WHEN len(t) > 5 THEN 'too_long' END AS reason,
         array_to_string(list_transform(t,
             lambda x: CASE WHEN regexp_full_match(x, '_+') THEN '_' ELSE x END), ',') AS key_text,
         CASE WHEN phrase IS NULL THEN 0 ELSE len(t) END::INTEGER AS n_tokens
  FROM rb),
valid AS (
  SELECT *, key_text AS query_key, CAST(timezone('UTC', asked_at) AS DATE) AS day
  FROM checked WHERE reason IS NULL)
"""

# Sentences cut from paragraphs.
PARAGRAPH_SENTENCES_CTE = r"""
frags AS (
  SELECT para_id, (i - 1)::INTEGER AS pos, parts[i] AS fragment
  FROM (SELECT para_id,
               regexp_split_to_array(regexp_replace(text, '[.\r\n]+$', ''), '[.\r\n]+') AS parts,
               regexp_replace(text, '[.\r\n]+$', '') AS body
        FROM paragraphs WHERE text IS NOT NULL),
       LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i)
  WHERE body <> ''),
psent AS (
  SELECT para_id, pos, regexp_replace(fragment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sentence
  FROM frags),
ptable AS (
  SELECT para_id, pos, para_id * 1000000 + pos AS sentence_id, sentence FROM psent
  WHERE length(sentence) > 50)
"""


# Candidates of a fresh store by rank, and every blanked window of the crawled text.
TEXT_BLANKS_CTE = r"""
stored AS (
  SELECT query_key, candidate, row_number() OVER (PARTITION BY query_key ORDER BY freq DESC, candidate) AS rank
  FROM resolved),
ptoks AS (SELECT regexp_extract_all(sentence, '[A-Za-z0-9_]+') AS t FROM ptable),
windows AS (
  SELECT k.n::INTEGER AS n, t[s.start : s.start + k.n - 1] AS w
  FROM ptoks, LATERAL (SELECT unnest(generate_series(1, len(t) - 1)) AS start) s,
       LATERAL (SELECT unnest(generate_series(2, least(5, len(t) - s.start + 1))) AS n) k),
hidden AS (
  SELECT n, (i - 1)::INTEGER AS blank_pos, w[i] AS candidate,
         array_to_string(w[1 : i - 1] || ['_'] || w[i + 1 : n], ',') AS query_key
  FROM windows, LATERAL (SELECT unnest(generate_series(1, n)) AS i))
"""

# Exported sentences and, numbered after them, those cut from paragraphs.
GROWN_SENTENCES_CTE = SENTENCES_CTE.replace("sentences AS", "exported AS", 1) + r""",
last AS (SELECT coalesce(max(sentence_id), -1) AS id FROM exported),
sentences AS (
  SELECT sentence_id, sentence FROM exported UNION ALL
  SELECT sentence_id + last.id + 1, sentence FROM ptable, last)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


def _salt(expr: str, buckets: int) -> str:
    width = len(str(buckets - 1))
    return (f"lpad(CAST(('0x' || substr(md5(CAST({expr} AS VARCHAR)), 1, 7))::BIGINT % {buckets}"
            f" AS VARCHAR), {width}, '0')")


R, S, N, C, ST, RQ, P = (RECORDS_CTE, SENTENCES_CTE, NGRAMS_CTE, CANDIDATES_CTE, STORE_CTE,
                         REQUESTS_CTE, PARAGRAPH_SENTENCES_CTE)

REFERENCE_SQL = {
    "ngram_count_ingestion": _with(R) + "SELECT n::INTEGER AS n, ngram, freq FROM totals",
    "parse_ngram_records": _with(R) + "SELECT shard, rec_key, n, ngram, year, count FROM kept",
    "raw_record_quarantine": _with(R) + """
        SELECT shard, rec_key, value, CASE WHEN value IS NULL THEN 'null' ELSE 'short' END AS reason
        FROM classified WHERE value IS NULL OR len(f) < 3""",
    "per_n_summary": _with(R) + """
        SELECT c.n::INTEGER AS n, count(*)::BIGINT AS n_records,
               count(*) FILTER (WHERE value IS NULL OR len(f) < 3)::BIGINT AS n_rejected,
               any_value(k.n_ngrams)::BIGINT AS n_ngrams, any_value(k.total_freq)::BIGINT AS total_freq
        FROM classified c LEFT JOIN (
          SELECT n, count(DISTINCT ngram) AS n_ngrams, sum(count) AS total_freq FROM kept GROUP BY n
        ) k ON c.n = k.n GROUP BY c.n""",
    "filter_alpha_ngrams": _with(R) + "SELECT ngram, freq FROM alpha",
    "split_sentences": _with(P) + "SELECT para_id, pos, fragment FROM frags",
    "duplicate_sentences": _with(P) + """
        SELECT sentence, count(*)::BIGINT AS n_copies, count(DISTINCT para_id)::BIGINT AS n_paragraphs,
               min(para_id) AS first_para_id
        FROM ptable GROUP BY sentence HAVING count(*) >= 2""",
    "read_sentence_text": _with(S) + "SELECT sentence_id, salt, sentence FROM sentences",
    "tokenize_sentences": _with(S) + """
        SELECT sentence_id, regexp_extract_all(sentence, '[A-Za-z0-9_]+') AS tokens,
               len(regexp_extract_all(sentence, '[A-Za-z0-9_]+'))::INTEGER AS n_tokens
        FROM sentences""",
    "salt_keys": _with(S) + f"""
        SELECT sentence_id, {_salt('sentence_id', 70)} AS salt,
               {_salt('sentence_id', 70)} || ':' || CAST(sentence_id AS VARCHAR) AS row_key,
               salt = {_salt('sentence_id', 70)} AS salt_ok
        FROM sentences""",
    "explode_ngrams": _with(R, S, N) + "SELECT sentence_id, start, n, ngram FROM occ",
    "build_ngram_index": _with(R, S, N) + """
        SELECT ngram, any_value(n)::INTEGER AS n, list_sort(list(sentence_id)) AS sentence_ids,
               count(*)::INTEGER AS n_sentences, sum(c)::BIGINT AS n_occurrences
        FROM postings GROUP BY ngram""",
    "hot_ngram_report": _with(R, S, N) + """
        SELECT row_number() OVER (ORDER BY n_sentences DESC, ngram)::INTEGER AS rank, ngram,
               n_sentences, n_occurrences, (n_sentences * n)::BIGINT AS id_copies
        FROM (SELECT ngram, any_value(n) AS n, count(*)::INTEGER AS n_sentences,
                     sum(c)::BIGINT AS n_occurrences FROM postings GROUP BY ngram)
        ORDER BY n_sentences DESC, ngram LIMIT 100""",
    "join_counts_index": _with(R, S, N) + """
        SELECT ngram, any_value(freq) AS freq, list_sort(list(sentence_id)) AS sentence_ids,
               count(*)::INTEGER AS n_sentences
        FROM joined GROUP BY ngram""",
    "unattested_ngrams": _with(R, S, N) + """
        SELECT ngram, freq, len(regexp_extract_all(ngram, '\\S+'))::INTEGER AS n FROM alpha
        WHERE ngram NOT IN (SELECT ngram FROM postings)""",
    "expand_candidates": _with(R, S, N, C) + """
        SELECT ngram, blank_pos, query_key, candidate, freq, n_sentences FROM expanded""",
    "blank_collisions": _with(R, S, N, C) + """
        SELECT query_key, candidate, count(*)::INTEGER AS n_ngrams,
               arg_min(ngram, (-freq, ngram)) AS kept_ngram, max(freq) AS kept_freq
        FROM expanded GROUP BY query_key, candidate HAVING count(*) >= 2""",
    "candidate_store_build": _with(R, S, N, C) + """
        SELECT row_key, query_key, family, qualifier, freq, n_ids, value FROM cells""",
    "store_diff": _with(R, S, N, C, ST) + """
        SELECT row_key, family, qualifier,
               CASE WHEN l.value IS NULL THEN 'added' WHEN c.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
               l.value AS old_value, c.value AS new_value
        FROM latest l FULL JOIN cells c USING (row_key, family, qualifier) WHERE l.value IS DISTINCT FROM c.value""",
    "store_point_lookup": _with(R, S, N, C, """
        asked(phrase, query_key) AS (VALUES ('the ___ of', 'the,_,of'), ('___ of the', '_,of,the'),
          ('of ___', 'of,_'), ('different ___ them', 'different,_,them')),
        top AS (
          SELECT * FROM (
            SELECT phrase, query_key, candidate, freq, ids,
                   row_number() OVER (PARTITION BY phrase ORDER BY freq DESC, candidate)::INTEGER AS rank
            FROM asked JOIN resolved USING (query_key)) WHERE rank <= 10),
        examples AS (
          SELECT phrase, rank, sentence, row_number() OVER (
            PARTITION BY phrase, rank ORDER BY score_e12 DESC NULLS FIRST, sentence_id) AS o
          FROM (SELECT phrase, rank, unnest(ids) AS sentence_id FROM top)
          JOIN sentences USING (sentence_id) JOIN scores USING (sentence_id))""") + """
        SELECT phrase, query_key, rank, candidate, freq, list(sentence ORDER BY o) AS examples
        FROM top JOIN examples USING (phrase, rank) WHERE o <= 3 GROUP BY ALL""",
    "store_split_points": _with(R, S, N, C) + """,
        sized AS (SELECT row_key, sum(octet_length(encode(row_key || family || qualifier || value))) AS b
                  FROM cells GROUP BY row_key),
        run AS (SELECT *, sum(b) OVER (ORDER BY row_key) AS upto, sum(b) OVER () AS total FROM sized),
        cut AS (SELECT *, least(97, upto * 98 // total) AS filled FROM run)
        SELECT row_number() OVER (ORDER BY filled)::INTEGER AS region, min(row_key) AS first_key,
               count(*)::BIGINT AS n_rows, sum(b)::BIGINT AS n_bytes
        FROM cut GROUP BY filled""",
    "text_blank_accuracy": _with(R, S, N, C, P, TEXT_BLANKS_CTE) + """
        SELECT n, blank_pos, count(*)::BIGINT AS n_blanks,
               count(*) FILTER (WHERE query_key IN (SELECT query_key FROM stored))::BIGINT AS n_answered,
               count(*) FILTER (WHERE rank = 1)::BIGINT AS n_top1, count(*) FILTER (WHERE rank <= 10)::BIGINT AS n_top10
        FROM hidden LEFT JOIN stored USING (query_key, candidate) GROUP BY n, blank_pos""",
    "context_phrase_lookup": _with(R, S, N, C, """
        asked(phrase, context, query_key) AS (VALUES ('the ___ of', 'and', 'the,_,of'),
          ('the ___ of', 'to the', 'the,_,of'), ('of ___', 'in', 'of,_')),
        near AS (
          SELECT DISTINCT context, sentence_id FROM asked, toks
          WHERE contains(' ' || array_to_string(t, ' ') || ' ', ' ' || context || ' ')),
        found AS (
          SELECT phrase, context, candidate, freq, n_sentences,
                 len(list_filter(ids, lambda i: list_contains(near_ids, i))) AS n_both
          FROM asked JOIN resolved USING (query_key)
          JOIN (SELECT context, list(sentence_id) AS near_ids FROM near GROUP BY context) USING (context))""") + """
        SELECT phrase, context, row_number() OVER (
                 PARTITION BY phrase, context ORDER BY n_both DESC, freq DESC, candidate)::INTEGER AS rank,
               candidate, freq, n_sentences::BIGINT AS n_sentences, n_both::BIGINT AS n_both
        FROM found WHERE n_both > 0""",
    "example_id_pages": _with(R, S, N, C) + f"""
        SELECT row_key, query_key, candidate AS qualifier, page::INTEGER AS page, freq, len(part)::INTEGER AS n_ids,
               array_to_string(list_transform(part,
                 lambda x: {_salt('x', 70)} || ':' || CAST(x AS VARCHAR)), ',') AS value
        FROM (SELECT {_salt('query_key', 98)} || ':' || query_key AS row_key, query_key, candidate, freq, page,
                     ids[(page - 1) * 100 + 1 : page * 100] AS part
              FROM resolved, LATERAL (SELECT unnest(generate_series(1, (len(ids) + 99) // 100)) AS page))""",
    "candidate_usage_years": _with(R, S, N, C) + """,
        yearly AS (SELECT ngram, year, sum(count) AS c FROM kept GROUP BY ngram, year),
        run AS (SELECT ngram, year, sum(c) OVER (PARTITION BY ngram ORDER BY year) AS upto,
                       sum(c) OVER (PARTITION BY ngram) AS total FROM yearly),
        years AS (SELECT ngram, min(year) AS first_year, max(year) AS last_year,
                         min(year) FILTER (WHERE 2 * upto >= total) AS median_year FROM run GROUP BY ngram)
        SELECT query_key, candidate, ngram, freq, first_year, last_year, median_year
        FROM resolved JOIN years USING (ngram)""",
    "store_repair": _with(S) + f""",
        won AS (
          SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY query_key, family, qualifier ORDER BY version DESC, row_key) AS rk
            FROM (SELECT *, substr(row_key, strpos(row_key, ':') + 1) AS query_key FROM store_cells)) WHERE rk = 1),
        listed AS (
          SELECT query_key, family, qualifier, i, TRY_CAST(string_split(f[i], ':')[-1] AS BIGINT) AS id
          FROM (SELECT *, string_split(value, ',') AS f FROM won),
               LATERAL (SELECT unnest(generate_series(2, len(f))) AS i)),
        once AS (SELECT query_key, family, qualifier, id, min(i) AS i FROM listed GROUP BY ALL),
        ids AS (
          SELECT o.query_key, o.family, o.qualifier,
                 string_agg({_salt('id', 70)} || ':' || CAST(id AS VARCHAR), ',' ORDER BY i)
                   FILTER (WHERE s.sentence_id IS NOT NULL) AS ids,
                 count(id) FILTER (WHERE s.sentence_id IS NULL) AS n_dropped
          FROM once o LEFT JOIN sentences s ON s.sentence_id = o.id GROUP BY ALL)
        SELECT {_salt('query_key', 98)} || ':' || query_key AS row_key, query_key, family, qualifier, version,
               concat_ws(',', split_part(value, ',', 1), ids) AS value, coalesce(n_dropped, 0)::INTEGER AS n_dropped
        FROM won LEFT JOIN ids USING (query_key, family, qualifier)""",
    "store_latest_cells": _with(ST) + """
        SELECT row_key, family, qualifier, salt, query_key, version, freq,
               len(example_ids)::INTEGER AS n_ids, example_ids FROM parsed""",
    "store_row_count": """
        SELECT count(DISTINCT row_key)::BIGINT AS n_rows,
               (SELECT count(*) FROM (SELECT DISTINCT row_key, family, qualifier FROM store_cells))::BIGINT
                 AS n_cells,
               count(*)::BIGINT AS n_versions
        FROM store_cells""",
    "cluster_by_salt": _with(ST) + """
        SELECT CAST(salt AS INTEGER) AS salt, count(*)::BIGINT AS n_cells, count(DISTINCT row_key)::BIGINT AS n_rows,
               min(row_key) AS first_row_key, max(row_key) AS last_row_key
        FROM parsed GROUP BY salt""",
    "store_row_keys": """
        SELECT row_key, count(DISTINCT (family, qualifier))::BIGINT AS n_cells,
               count(*)::BIGINT AS n_versions, max(version) AS newest
        FROM store_cells GROUP BY row_key""",
    "query_key_fanout": _with(ST) + """
        SELECT query_key, count(*)::BIGINT AS n_candidates, sum(freq)::BIGINT AS total_freq,
               sum(len(example_ids))::BIGINT AS total_ids, sum(octet_length(encode(value)))::BIGINT
                 AS value_bytes
        FROM parsed GROUP BY query_key""",
    "dangling_example_ids": _with(ST, S) + """
        SELECT DISTINCT row_key, qualifier, id AS sentence_id
        FROM (SELECT row_key, qualifier, unnest(example_ids) AS id FROM parsed)
        WHERE id IS NOT NULL AND id NOT IN (SELECT sentence_id FROM sentences)""",
    "top_candidates": _with(ST) + """
        SELECT query_key, rank, qualifier AS candidate, freq FROM ranked WHERE rank <= 10""",
    "nest_candidates": _with(ST) + f"""
        SELECT query_key, {_salt('query_key', 98)} || ':' || query_key AS row_key,
               list(struct_pack(rank := rank, candidate := qualifier, freq := freq) ORDER BY rank)
                 FILTER (WHERE rank <= 10) AS candidates,
               count(*)::INTEGER AS n_candidates
        FROM ranked GROUP BY query_key""",
    "salt_audit": _with(S) + f"""
        SELECT 'store' AS source, key, given_salt, expected_salt FROM (
          SELECT substr(row_key, strpos(row_key, ':') + 1) AS key, split_part(row_key, ':', 1) AS given_salt,
                 {_salt("substr(row_key, strpos(row_key, ':') + 1)", 98)} AS expected_salt
          FROM (SELECT DISTINCT row_key FROM store_cells)) WHERE given_salt <> expected_salt
        UNION ALL
        SELECT 'sentence', CAST(sentence_id AS VARCHAR), salt, {_salt('sentence_id', 70)}
        FROM sentences WHERE salt <> {_salt('sentence_id', 70)}""",
    "phrase_validation": _with(RQ) + """
        SELECT lookup_id, reason IS NULL AS valid, reason,
               CASE WHEN reason IS NULL THEN key_text END AS query_key, n_tokens FROM checked""",
    "lookup_candidates": _with(ST, RQ) + """
        SELECT p.query_key, p.qualifier AS candidate, p.freq, a.n_requests
        FROM parsed p JOIN (SELECT query_key, count(*)::BIGINT AS n_requests FROM valid GROUP BY query_key) a
          ON p.query_key = a.query_key""",
    "lookup_misses": _with(ST, RQ) + """
        SELECT query_key, count(*)::BIGINT AS n_requests, min(asked_at) AS first_asked_at FROM valid
        WHERE query_key NOT IN (SELECT query_key FROM parsed) GROUP BY query_key""",
    "missed_phrase_backoff": _with(ST, RQ) + """,
        missed AS (SELECT query_key, count(*)::BIGINT AS n_requests FROM valid
                   WHERE query_key NOT IN (SELECT query_key FROM parsed) GROUP BY query_key),
        cut AS (SELECT query_key, n_requests, string_split(query_key, ',') AS w FROM missed),
        parts AS (
          SELECT query_key, n_requests, a, b - a + 1 AS len, array_to_string(w[a:b], ',') AS part_key
          FROM cut, LATERAL (SELECT unnest(generate_series(1, len(w))) AS a),
               LATERAL (SELECT unnest(generate_series(a + 1, len(w))) AS b)
          WHERE list_contains(w[a:b], '_') AND b - a + 1 < len(w)),
        best AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_key ORDER BY len DESC, a) AS o
                         FROM parts WHERE part_key IN (SELECT query_key FROM parsed)) WHERE o = 1)
        SELECT b.query_key, part_key, rank, qualifier AS candidate, freq, n_requests
        FROM best b JOIN ranked r ON r.query_key = b.part_key WHERE rank <= 10""",
    "several_blanks_lookup": _with(R, S, N, RQ) + """,
        open AS (
          SELECT string_split(key_text, ',') AS p, key_text AS pattern, count(*)::BIGINT AS n_requests FROM checked
          WHERE reason = 'many_blanks' AND n_tokens BETWEEN 2 AND 5 GROUP BY key_text),
        counted AS (SELECT DISTINCT ngram, freq, string_split(ngram, ' ') AS w FROM joined),
        fits AS (
          SELECT *, row_number() OVER (PARTITION BY pattern ORDER BY freq DESC, ngram)::INTEGER AS rank
          FROM open JOIN counted ON len(p) = len(w)
          WHERE len(list_filter(generate_series(1, len(p)), lambda i: p[i] <> '_' AND p[i] <> w[i])) = 0)
        SELECT pattern, rank, ngram, array_to_string(list_transform(
                 list_filter(generate_series(1, len(p)), lambda i: p[i] = '_'), lambda i: w[i]), ',') AS words,
               freq, n_requests
        FROM fits WHERE rank <= 10""",
    "missed_phrase_spelling": _with(ST, RQ) + """,
        missed AS (SELECT query_key, count(*)::BIGINT AS n_requests, string_split(query_key, ',') AS a FROM valid
                   WHERE query_key NOT IN (SELECT query_key FROM parsed) GROUP BY query_key),
        first AS (SELECT query_key AS stored_key, qualifier, freq, string_split(query_key, ',') AS b
                  FROM ranked WHERE rank = 1),
        pairs AS (SELECT *, list_filter(generate_series(1, len(a)), lambda i: a[i] <> b[i]) AS i
                  FROM missed JOIN first ON len(a) = len(b))
        SELECT query_key, stored_key, qualifier AS candidate, freq, n_requests FROM pairs
        WHERE len(i) = 1 AND a[i[1]] <> '_' AND b[i[1]] <> '_' AND levenshtein(a[i[1]], b[i[1]]) = 1""",
    "query_popularity_daily": _with(RQ) + """
        SELECT day, query_key, count(*)::BIGINT AS n_requests, count(DISTINCT session)::BIGINT AS n_sessions,
               count(picked_word)::BIGINT AS n_picked
        FROM valid GROUP BY day, query_key""",
    "pick_agreement": _with(ST, RQ) + """
        SELECT v.day, count(*)::BIGINT AS n_picked,
               count(*) FILTER (WHERE r.rank = 1)::BIGINT AS n_top1,
               count(r.rank)::BIGINT AS n_top10
        FROM valid v LEFT JOIN (SELECT * FROM ranked WHERE rank <= 10) r
          ON v.query_key = r.query_key AND v.picked_word = r.qualifier
        WHERE v.picked_word IS NOT NULL GROUP BY v.day""",
    "lookup_lateness": _with(RQ) + """
        SELECT CAST(timezone('UTC', asked_at) AS DATE) AS day, count(*)::BIGINT AS n_requests,
               count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(asked_at) > 3600000000)::BIGINT
                 AS n_late_1h,
               count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(asked_at) > 86400000000)::BIGINT
                 AS n_late_1d,
               floor(max(epoch_us(arrived_at) - epoch_us(asked_at)) / 1000000)::BIGINT AS max_delay_s
        FROM req GROUP BY 1""",
    "select_covering_sentences": _with(ST, S) + """
        SELECT sentence_id, count(DISTINCT query_key)::BIGINT AS n_queries FROM (
          SELECT query_key, unnest(example_ids) AS sentence_id FROM parsed)
        WHERE sentence_id IN (SELECT sentence_id FROM sentences)
        GROUP BY sentence_id HAVING count(DISTINCT query_key) >= 2""",
    "plan_buckets": _with(S) + """,
        sized AS (SELECT sentence_id, octet_length(encode(CAST(sentence_id AS VARCHAR)))
                           + octet_length(encode(sentence)) AS bytes FROM sentences),
        b AS (SELECT greatest(1, ceil(coalesce(sum(bytes), 0) / 1048576))::BIGINT AS buckets FROM sized),
        keyed AS (
          SELECT s.bytes, b.buckets,
                 ((('0x' || substr(md5(CAST(s.sentence_id AS VARCHAR)), 1, 7))::BIGINT) % b.buckets) AS bucket,
                 lpad(CAST(((('0x' || substr(md5(CAST(s.sentence_id AS VARCHAR)), 1, 7))::BIGINT)
                            % b.buckets) AS VARCHAR), length(CAST(b.buckets - 1 AS VARCHAR))::INTEGER, '0')
                   || ':' || CAST(s.sentence_id AS VARCHAR) AS row_key
          FROM sized s, b)
        SELECT g.bucket::INTEGER AS bucket, b.buckets::INTEGER AS buckets,
               count(k.row_key)::BIGINT AS n_rows, coalesce(sum(k.bytes), 0)::BIGINT AS n_bytes,
               min(k.row_key) AS first_key
        FROM b, LATERAL (SELECT unnest(generate_series(0, b.buckets - 1)) AS bucket) g
        LEFT JOIN keyed k ON k.bucket = g.bucket
        GROUP BY g.bucket, b.buckets""",
    "reload_answer_gain": _with(R, S, N, C, ST, RQ) + """,
        per_key AS (SELECT day, query_key, count(*) AS c FROM valid GROUP BY day, query_key),
        old AS (SELECT DISTINCT query_key FROM parsed),
        new AS (SELECT DISTINCT query_key FROM expanded)
        SELECT day, sum(c)::BIGINT AS n_valid,
               coalesce(sum(c) FILTER (WHERE o.query_key IS NOT NULL), 0)::BIGINT AS n_answered_existing,
               coalesce(sum(c) FILTER (WHERE n.query_key IS NOT NULL), 0)::BIGINT AS n_answered_fresh,
               coalesce(sum(c) FILTER (WHERE n.query_key IS NOT NULL AND o.query_key IS NULL), 0)::BIGINT
                 AS n_gained,
               coalesce(sum(c) FILTER (WHERE o.query_key IS NOT NULL AND n.query_key IS NULL), 0)::BIGINT
                 AS n_lost
        FROM per_key p LEFT JOIN old o ON p.query_key = o.query_key
        LEFT JOIN new n ON p.query_key = n.query_key
        GROUP BY day""",
    "candidate_bucket_sizes": _with(R, S, N, C) + """,
        per_row AS (
          SELECT CAST(split_part(row_key, ':', 1) AS INTEGER) AS bucket, row_key, count(*) AS c,
                 sum(octet_length(encode(row_key)) + octet_length(encode(qualifier))
                     + octet_length(encode(value))) AS b
          FROM cells GROUP BY 1, 2),
        per AS (SELECT bucket, count(*) AS n_rows, sum(c) AS n_cells, sum(b) AS n_bytes,
                       max(b) AS max_row_bytes FROM per_row GROUP BY bucket)
        SELECT g.bucket::INTEGER AS bucket, coalesce(n_rows, 0)::BIGINT AS n_rows,
               coalesce(n_cells, 0)::BIGINT AS n_cells, coalesce(n_bytes, 0)::BIGINT AS n_bytes,
               coalesce(max_row_bytes, 0)::BIGINT AS max_row_bytes,
               greatest(1, ceil(coalesce(n_bytes, 0) / 268435456))::INTEGER AS files_needed
        FROM (SELECT unnest(generate_series(0, 97)) AS bucket) g LEFT JOIN per ON per.bucket = g.bucket""",
}
