"""Reference SQL for some jobs, stating their results independently of Spark.

Each statement runs in DuckDB over the store tables registered as views
under their own names (``doc_files``, ``doc_lines``, ...).  The tests
compare the Spark jobs with them row for row.  They are deliberately
written in another style than the jobs (window ranking instead of struct
aggregates, token tables instead of regular-expression hit lists).
"""

# The corpus: latest version per path, readable, and its distinct lines.
_CORPUS = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY version DESC) AS rn FROM doc_files
  ) WHERE rn = 1 AND NOT deleted AND NOT (starts_with(name, '_') OR starts_with(name, '.')) AND dir = root
),
lines AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, text FROM doc_lines
),
words AS (
  SELECT cur.path AS doc_id,
         unnest(string_split(lower(regexp_replace(lines.text, '[^A-Za-z]+', ' ', 'g')), ' ')) AS word
  FROM lines JOIN cur USING (file_id)
  WHERE lines.text IS NOT NULL
)"""

WHOLE_WORD_COUNTS_SQL = f"""
WITH {_CORPUS}
SELECT doc_id, word AS keyword, count(*)::BIGINT AS n
FROM words WHERE word IN ('education', 'politics', 'sports', 'agriculture')
GROUP BY doc_id, word
"""

DOMINANT_KEYWORD_SQL = f"""
WITH {_CORPUS},
counts AS (
  SELECT doc_id, word AS keyword, count(*)::BIGINT AS n
  FROM words WHERE word IN ('education', 'politics', 'sports', 'agriculture') GROUP BY doc_id, word
)
SELECT doc_id, keyword, n FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, keyword) AS r FROM counts
) WHERE r = 1
"""

DOMINANT_REPORT_SQL = f"""
SELECT keyword, count(*)::BIGINT AS n_docs FROM ({DOMINANT_KEYWORD_SQL}) GROUP BY keyword
"""

LETTER_TOKEN_COUNTS_SQL = f"""
WITH {_CORPUS}
SELECT doc_id, word AS token, count(*)::BIGINT AS n FROM words WHERE word <> '' GROUP BY doc_id, word
"""

SKIPPED_FILE_AUDIT_SQL = """
SELECT file_id, path, version,
  CASE WHEN version < max(version) OVER (PARTITION BY path) THEN 'superseded'
       WHEN deleted THEN 'deleted'
       WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden'
       WHEN dir <> root THEN 'subdirectory' END AS reason
FROM doc_files
QUALIFY reason IS NOT NULL
"""

REDELIVERY_AUDIT_SQL = """
WITH per_line AS (
  SELECT file_id, line_no, count(*) AS rows, bool_or(text IS NULL) AS null_line,
         list(ingested_at) AS ins
  FROM doc_lines GROUP BY file_id, line_no
)
SELECT p.file_id,
       bool_or(f.file_id IS NOT NULL) AS listed,
       sum(p.rows)::BIGINT AS rows,
       count(*)::BIGINT AS lines,
       (sum(p.rows) - count(*))::BIGINT AS redelivered,
       sum(CASE WHEN p.null_line THEN 1 ELSE 0 END)::BIGINT AS null_lines,
       CASE WHEN bool_or(f.file_id IS NOT NULL) THEN
         sum(len(list_filter(p.ins, lambda t: t > f.arrived_at + INTERVAL 24 HOUR)))::BIGINT END AS late_rows
FROM per_line p LEFT JOIN doc_files f USING (file_id)
GROUP BY p.file_id
"""

OUT_OF_ORDER_VERSIONS_SQL = """
SELECT a.file_id, a.path, a.version, a.arrived_at, max(b.version) AS newer_version
FROM doc_files a JOIN doc_files b
  ON a.path = b.path AND b.version > a.version AND b.arrived_at < a.arrived_at
GROUP BY a.file_id, a.path, a.version, a.arrived_at
"""

TOPIC_LABEL_CONSENSUS_SQL = """
WITH t AS (
  SELECT file_id,
         CASE WHEN lower(trim(topic)) = 'agri' THEN 'agriculture' ELSE lower(trim(topic)) END AS topic
  FROM topic_labels
),
v AS (
  SELECT file_id, topic, count(*) AS c FROM t
  WHERE topic IN ('education', 'politics', 'sports', 'agriculture', 'health', 'finance', 'music', 'travel', 'other')
  GROUP BY file_id, topic
),
r AS (
  SELECT *, rank() OVER (PARTITION BY file_id ORDER BY c DESC) AS rk,
            sum(c) OVER (PARTITION BY file_id) AS labels FROM v
)
SELECT file_id,
       CASE WHEN count(*) = 1 THEN min(topic) END AS topic,
       max(c)::BIGINT AS votes, max(labels)::BIGINT AS labels
FROM r WHERE rk = 1 GROUP BY file_id
"""

RESUMABLE_RUNS_SQL = """
WITH s AS (
  SELECT run_id, max(CASE WHEN stage = 'counts' THEN 1
                          WHEN stage IN ('winners', 'profiles') THEN 2
                          ELSE 3 END) AS last_stage
  FROM stage_lines GROUP BY run_id
)
SELECT r.run_id, r.job, s.last_stage::INTEGER AS last_stage,
  CASE WHEN r.job = 'dominant' AND s.last_stage = 1 THEN 'winners'
       WHEN r.job = 'dominant' THEN 'winner_histogram'
       WHEN s.last_stage = 1 THEN 'profiles'
       ELSE 'signature_histogram' END AS next_stage
FROM runs r JOIN s USING (run_id)
WHERE s.last_stage IN (1, 2) AND (r.status IS NULL OR r.status <> 'running')
"""

DOCUMENTS_DOMINANT_WORDS_SQL = """
WITH w AS (
  SELECT doc_id, unnest(string_split(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), ' ')) AS word
  FROM documents
),
c AS (
  SELECT doc_id, word AS keyword, count(*) AS n FROM w
  WHERE word IN ('that', 'for', 'was', 'with') GROUP BY doc_id, word
)
SELECT keyword, count(*)::BIGINT AS n_docs FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, keyword) AS r FROM c
) WHERE r = 1 GROUP BY keyword
"""

CONVERSATIONS_WORD_COUNTS_SQL = """
WITH w AS (
  SELECT conv_id, unnest(string_split(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), ' ')) AS word
  FROM conversations
)
SELECT conv_id, word AS keyword, count(*)::BIGINT AS n FROM w
WHERE word IN ('that', 'for', 'was', 'with') GROUP BY conv_id, word
"""

# Leftmost deletion as a recursion: DuckDB's regexp_replace without the
# 'g' flag removes only the first match.
DOCUMENTS_SUBSTRING_COUNTS_SQL = """
WITH RECURSIVE kw(i, k) AS (VALUES (1, 'tion'), (2, 'the'), (3, 'ent'), (4, 'ing')),
tok AS (
  SELECT doc_id, unnest(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f]+')) AS t FROM documents
),
step(doc_id, t, i, hit) AS (
  SELECT doc_id, t, 1, CAST(NULL AS VARCHAR) FROM tok WHERE regexp_matches(t, 'tion|the|ent|ing')
  UNION ALL
  SELECT doc_id,
         CASE WHEN contains(t, k) THEN regexp_replace(t, k, '') ELSE t END,
         CASE WHEN contains(t, k) THEN i ELSE i + 1 END,
         CASE WHEN contains(t, k) THEN k END
  FROM step JOIN kw USING (i)
)
SELECT doc_id, hit AS keyword, count(*)::BIGINT AS n FROM step WHERE hit IS NOT NULL GROUP BY doc_id, hit
"""

_COUNTS = f"""
WITH {_CORPUS},
counts AS (
  SELECT doc_id, word AS keyword, count(*)::BIGINT AS n
  FROM words WHERE word IN ('education', 'politics', 'sports', 'agriculture') GROUP BY doc_id, word
)"""

DOMINANT_MARGIN_SQL = f"""
{_COUNTS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, keyword) AS r FROM counts)
SELECT a.doc_id, a.keyword AS winner, a.n AS winner_n, b.keyword AS runner_up,
       coalesce(b.n, 0)::BIGINT AS runner_n, (a.n - coalesce(b.n, 0))::BIGINT AS margin
FROM ranked a LEFT JOIN ranked b ON a.doc_id = b.doc_id AND b.r = 2
WHERE a.r = 1
"""

TOP_DOCUMENTS_PER_KEYWORD_SQL = f"""
{_COUNTS}
SELECT keyword, rank::INTEGER AS rank, doc_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, doc_id) AS rank FROM counts
) WHERE rank <= 10
"""

DIRECTORY_KEYWORD_TOTALS_SQL = f"""
{_COUNTS}
SELECT cur.root, keyword, count(*)::BIGINT AS docs, sum(n)::BIGINT AS hits
FROM counts JOIN cur ON cur.path = counts.doc_id GROUP BY cur.root, keyword
"""

DIRECTORY_DOMINANT_HISTOGRAM_SQL = f"""
{_COUNTS}
SELECT cur.root, keyword, count(*)::BIGINT AS n_docs FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, keyword) AS r FROM counts
) w JOIN cur ON cur.path = w.doc_id WHERE r = 1 GROUP BY cur.root, keyword
"""

MONTHLY_DOMINANT_HISTOGRAM_SQL = f"""
{_COUNTS}
SELECT strftime(cur.modified_at, '%Y-%m') AS month, keyword, count(*)::BIGINT AS n_docs FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, keyword) AS r FROM counts
) w JOIN cur ON cur.path = w.doc_id WHERE r = 1 GROUP BY 1, 2
"""

KEYWORD_COOCCURRENCE_SQL = f"""
{_COUNTS},
pairs AS (
  SELECT a.keyword AS keyword_a, b.keyword AS keyword_b
  FROM (VALUES ('agriculture'), ('education'), ('politics'), ('sports')) a(keyword),
       (VALUES ('agriculture'), ('education'), ('politics'), ('sports')) b(keyword)
  WHERE a.keyword < b.keyword
)
SELECT p.keyword_a, p.keyword_b, count(DISTINCT x.doc_id)::BIGINT AS n_docs
FROM pairs p
LEFT JOIN counts x ON x.keyword = p.keyword_a
LEFT JOIN counts y ON y.keyword = p.keyword_b AND y.doc_id = x.doc_id
WHERE y.doc_id IS NOT NULL OR x.doc_id IS NULL
GROUP BY p.keyword_a, p.keyword_b
UNION ALL
SELECT p.keyword_a, p.keyword_b, 0 FROM pairs p
WHERE NOT EXISTS (
  SELECT 1 FROM counts x JOIN counts y ON x.doc_id = y.doc_id
  WHERE x.keyword = p.keyword_a AND y.keyword = p.keyword_b
)
"""

CORPUS_LINE_STATS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY version DESC) AS rn FROM doc_files
  ) WHERE rn = 1 AND NOT deleted AND NOT (starts_with(name, '_') OR starts_with(name, '.')) AND dir = root
),
lines AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, text FROM doc_lines),
per_line AS (
  SELECT file_id, line_no, text,
         list_filter(string_split(lower(regexp_replace(coalesce(text, ''), '[^A-Za-z]+', ' ', 'g')), ' '),
                     lambda w: w <> '') AS words
  FROM lines
)
SELECT cur.path AS doc_id, p.file_id, count(*)::BIGINT AS lines,
       sum(CASE WHEN p.text IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_lines,
       sum(coalesce(length(p.text), 0))::BIGINT AS chars,
       sum(len(p.words))::BIGINT AS letter_tokens,
       sum(len(list_filter(p.words, lambda w: w IN ('education', 'politics', 'sports', 'agriculture'))))::BIGINT
         AS word_hits
FROM per_line p JOIN cur USING (file_id)
GROUP BY cur.path, p.file_id
"""

KEYWORD_SET_VALIDATION_SQL = """
WITH k AS (
  SELECT set_id, position, mode, lower(keyword) AS kw FROM keyword_sets
),
agg AS (
  SELECT set_id, count(*)::INTEGER AS n_keywords,
    bool_or(kw IS NULL OR kw = '') AS e,
    bool_or(regexp_matches(kw, '[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]')) AS w,
    count(kw) <> count(DISTINCT kw) AS d,
    bool_or(mode IN ('word', 'both') AND NOT regexp_full_match(coalesce(kw, ''), '[a-z]+')) AS l,
    bool_or(regexp_matches(kw, '[/,-]')) AS s
  FROM k GROUP BY set_id
)
SELECT set_id, n_keywords,
  CASE WHEN e OR w OR d OR l OR s THEN false ELSE true END AS valid,
  CASE WHEN e THEN 'null_or_empty' WHEN w THEN 'whitespace' WHEN d THEN 'duplicate'
       WHEN l THEN 'non_letter' WHEN s THEN 'separator' END AS reason
FROM agg
"""

PAGES_DOMINANT_WORDS_SQL = """
WITH w AS (
  SELECT page_id, unnest(string_split(lower(regexp_replace(html, '[^A-Za-z]+', ' ', 'g')), ' ')) AS word
  FROM pages
),
c AS (
  SELECT page_id, word AS keyword, count(*) AS n FROM w
  WHERE word IN ('that', 'for', 'was', 'with') GROUP BY page_id, word
)
SELECT keyword, count(*)::BIGINT AS n_docs FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY n DESC, keyword) AS r FROM c
) WHERE r = 1 GROUP BY keyword
"""

# Consuming substring counts over the corpus.  DuckDB lower-cases a dotted
# capital I to a plain i, Java to i plus a combining dot; the replace spells
# out the Java mapping first.
_SUBSTRING = f"""
WITH RECURSIVE {_CORPUS},
kw(i, k) AS (VALUES (1, 'education'), (2, 'politics'), (3, 'sports'), (4, 'agriculture')),
tok AS (
  SELECT cur.path AS doc_id,
         unnest(regexp_split_to_array(lower(replace(lines.text, 'İ', 'i' || chr(775))), '[ \\t\\n\\r\\f]+')) AS t
  FROM lines JOIN cur USING (file_id) WHERE lines.text IS NOT NULL
),
step(doc_id, t, i, hit) AS (
  SELECT doc_id, t, 1, CAST(NULL AS VARCHAR) FROM tok
  WHERE regexp_matches(t, 'education|politics|sports|agriculture')
  UNION ALL
  SELECT doc_id,
         CASE WHEN contains(t, k) THEN regexp_replace(t, k, '') ELSE t END,
         CASE WHEN contains(t, k) THEN i ELSE i + 1 END,
         CASE WHEN contains(t, k) THEN k END
  FROM step JOIN kw USING (i)
),
sub AS (SELECT doc_id, hit AS keyword, count(*)::BIGINT AS n FROM step WHERE hit IS NOT NULL GROUP BY doc_id, hit),
wc AS (
  SELECT doc_id, word AS keyword, count(*)::BIGINT AS n
  FROM words WHERE word IN ('education', 'politics', 'sports', 'agriculture') GROUP BY doc_id, word
),
sig AS (
  SELECT doc_id, list(keyword ORDER BY n, keyword) AS signature
  FROM (SELECT doc_id, n, max(keyword) AS keyword FROM sub GROUP BY doc_id, n) GROUP BY doc_id
)"""

SUBSTRING_COUNTS_SQL = f"{_SUBSTRING}\nSELECT doc_id, keyword, n FROM sub"

KEYWORD_PROFILE_SQL = f"""{_SUBSTRING}
SELECT doc_id, list({{'keyword': keyword, 'n': n}} ORDER BY keyword) AS profile FROM sub GROUP BY doc_id
"""

RANK_SIGNATURE_SQL = f"{_SUBSTRING}\nSELECT doc_id, signature FROM sig"

RANK_SIGNATURE_KEEP_TIES_SQL = f"""{_SUBSTRING}
SELECT doc_id, list(keyword ORDER BY n, keyword) AS signature FROM sub GROUP BY doc_id
"""

SAME_RANK_REPORT_SQL = f"""{_SUBSTRING}
SELECT signature, count(*)::BIGINT AS n_docs FROM sig GROUP BY signature
"""

SIGNATURE_LENGTH_HISTOGRAM_SQL = f"""{_SUBSTRING}
SELECT len(signature)::INTEGER AS length, count(*)::BIGINT AS n_docs FROM sig GROUP BY 1
"""

SIGNATURE_POSITION_HISTOGRAM_SQL = f"""{_SUBSTRING}
SELECT signature[p] AS keyword, p::INTEGER AS position, count(*)::BIGINT AS n_docs
FROM sig, range(1, 7) r(p) WHERE p <= len(signature) GROUP BY 1, 2
"""

MATCHER_DISAGREEMENT_SQL = f"""{_SUBSTRING}
SELECT coalesce(wc.doc_id, sub.doc_id) AS doc_id, coalesce(wc.keyword, sub.keyword) AS keyword,
       coalesce(wc.n, 0)::BIGINT AS word_n, coalesce(sub.n, 0)::BIGINT AS sub_n
FROM wc FULL OUTER JOIN sub ON wc.doc_id = sub.doc_id AND wc.keyword = sub.keyword
WHERE coalesce(wc.n, 0) <> coalesce(sub.n, 0)
"""

KEYWORD_DOCUMENT_FREQUENCY_SQL = f"""{_SUBSTRING},
modes AS (SELECT 'word' AS mode, * FROM wc UNION ALL SELECT 'substring', * FROM sub),
grid AS (
  SELECT m.mode, k.keyword FROM (VALUES ('word'), ('substring')) m(mode),
       (VALUES ('education'), ('politics'), ('sports'), ('agriculture')) k(keyword)
)
SELECT g.mode, g.keyword, count(x.doc_id)::BIGINT AS docs, coalesce(sum(x.n), 0)::BIGINT AS hits
FROM grid g LEFT JOIN modes x ON x.mode = g.mode AND x.keyword = g.keyword
GROUP BY g.mode, g.keyword
"""

ABSENT_KEYWORD_REPORT_SQL = f"""{_SUBSTRING},
modes AS (SELECT 'word' AS mode, * FROM wc UNION ALL SELECT 'substring', * FROM sub),
grid AS (
  SELECT m.mode, k.keyword FROM (VALUES ('word'), ('substring')) m(mode),
       (VALUES ('education'), ('politics'), ('sports'), ('agriculture')) k(keyword)
),
hit_docs AS (SELECT mode, count(DISTINCT doc_id) AS d FROM modes GROUP BY mode)
SELECT g.mode, g.keyword,
       (coalesce(h.d, 0) - (SELECT count(*) FROM modes x WHERE x.mode = g.mode AND x.keyword = g.keyword))::BIGINT
         AS n_docs
FROM grid g LEFT JOIN hit_docs h USING (mode)
"""

# Saved stage lines: copies dropped, trailing CR removed, empty lines skipped.
_STAGE = """
st AS (
  SELECT run_id, stage, part_file, line_no, regexp_replace(line, '\\r$', '') AS l
  FROM (SELECT DISTINCT ON (run_id, stage, part_file, line_no) * FROM stage_lines)
),
"""

_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int(x: str, low: int = 1) -> str:
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]{{1,38}}') "
        f"AND TRY_CAST({t} AS DECIMAL(38,0)) BETWEEN {low} AND 2147483647 "
        f"THEN TRY_CAST({t} AS DECIMAL(38,0))::BIGINT END"
    )


_COUNTS_LINES = f"""
WITH {_STAGE}
c AS (
  SELECT run_id,
         regexp_extract(l, '^(.*)\\t[^\\t]*$', 1) AS key,
         regexp_extract(l, '^.*\\t([^\\t]*)$', 1) AS num,
         contains(l, chr(9)) AS has_tab
  FROM st WHERE stage = 'counts' AND l <> ''
),
good AS (
  SELECT run_id,
         regexp_extract(key, '^(.*)/[^/]*$', 1) AS doc_id,
         regexp_extract(key, '^.*/([^/]*)$', 1) AS keyword,
         {_int('num')} AS n
  FROM c WHERE has_tab AND contains(key, '/')
),
saved AS (
  SELECT run_id, doc_id, keyword, max(n) AS n FROM good
  WHERE keyword <> '' AND n IS NOT NULL GROUP BY run_id, doc_id, keyword
)"""

PARSE_SAVED_COUNTS_SQL = f"{_COUNTS_LINES}\nSELECT run_id, doc_id, keyword, n FROM saved"

PARSE_SAVED_WINNERS_SQL = f"""
WITH {_STAGE}
w AS (
  SELECT run_id, part_file, line_no, split_part(l, chr(9), 1) AS first, contains(l, chr(9)) AS has_tab
  FROM st WHERE stage = 'winners' AND l <> ''
)
SELECT run_id, part_file, line_no, split_part(first, '-', 1) AS keyword,
       {_int("substr(first, strpos(first, '-') + 1)")} AS n
FROM w
WHERE has_tab AND contains(first, '-') AND {_int("substr(first, strpos(first, '-') + 1)")} IS NOT NULL
"""

PARSE_SAVED_PROFILES_SQL = f"""
WITH {_STAGE}
p AS (
  SELECT run_id, part_file, line_no,
         regexp_extract(l, '^(.*)\\t[^\\t]*$', 1) AS doc_id,
         regexp_extract(l, '^.*\\t([^\\t]*)$', 1) AS items
  FROM st WHERE stage = 'profiles' AND l <> '' AND contains(l, chr(9))
),
i AS (
  SELECT run_id, part_file, line_no, doc_id, unnest(string_split(items, ',')) AS item FROM p
),
parsed AS (
  SELECT *, split_part(item, '-', 1) AS keyword,
         CASE WHEN contains(item, '-') THEN {_int("substr(item, strpos(item, '-') + 1)")} END AS n
  FROM i WHERE item <> ''
),
bad AS (
  SELECT DISTINCT run_id, part_file, line_no FROM parsed WHERE n IS NULL OR keyword = ''
)
SELECT run_id, doc_id, keyword, max(n) AS n
FROM parsed ANTI JOIN bad USING (run_id, part_file, line_no)
GROUP BY run_id, doc_id, keyword
"""

PARSE_SAVED_HISTOGRAMS_SQL = f"""
WITH {_STAGE}
h AS (
  SELECT run_id, stage,
         list_filter(string_split(regexp_extract(l, '^(.*)\\t[^\\t]*$', 1), ','), lambda x: x <> '') AS signature,
         {_int("regexp_extract(l, '^.*\\t([^\\t]*)$', 1)", low=0)} AS n_docs
  FROM st WHERE stage IN ('winner_histogram', 'signature_histogram') AND l <> '' AND contains(l, chr(9))
)
SELECT run_id, stage, signature, max(n_docs) AS n_docs FROM h WHERE n_docs IS NOT NULL
GROUP BY run_id, stage, signature
"""

_ELIGIBLE = """
saved_stages AS (
  SELECT run_id, bool_or(stage = 'counts') AS c, bool_or(stage = 'winners') AS w,
         bool_or(stage = 'profiles') AS p, bool_or(stage = 'winner_histogram') AS wh,
         bool_or(stage = 'signature_histogram') AS sh
  FROM stage_lines GROUP BY run_id
)"""

DOMINANT_RESUME_FROM_COUNTS_SQL = f"""{_COUNTS_LINES},
{_ELIGIBLE},
runs_ok AS (
  SELECT run_id FROM runs JOIN saved_stages USING (run_id) WHERE job = 'dominant' AND c AND NOT w AND NOT wh
),
win AS (
  SELECT run_id, doc_id, keyword, row_number() OVER (PARTITION BY run_id, doc_id ORDER BY n DESC, keyword) AS r
  FROM saved WHERE run_id IN (SELECT run_id FROM runs_ok)
)
SELECT run_id, keyword, count(*)::BIGINT AS n_docs FROM win WHERE r = 1 GROUP BY run_id, keyword
"""

SAME_RANK_RESUME_FROM_COUNTS_SQL = f"""{_COUNTS_LINES},
{_ELIGIBLE},
runs_ok AS (
  SELECT run_id FROM runs JOIN saved_stages USING (run_id) WHERE job = 'same_rank' AND c AND NOT p AND NOT sh
),
sig AS (
  SELECT run_id, doc_id, list(keyword ORDER BY n, keyword) AS signature FROM (
    SELECT run_id, doc_id, n, max(keyword) AS keyword FROM saved
    WHERE run_id IN (SELECT run_id FROM runs_ok) GROUP BY run_id, doc_id, n
  ) GROUP BY run_id, doc_id
)
SELECT run_id, signature, count(*)::BIGINT AS n_docs FROM sig GROUP BY run_id, signature
"""

KEYWORD_DENSITY_SQL = f"""
SELECT doc_id, letter_tokens AS tokens, word_hits AS hits, 1000.0 * word_hits / letter_tokens AS per_thousand
FROM ({CORPUS_LINE_STATS_SQL}) WHERE letter_tokens > 0
"""

SAME_RANK_KEEP_TIES_REPORT_SQL = f"""{_SUBSTRING}
SELECT signature, count(*)::BIGINT AS n_docs FROM (
  SELECT doc_id, list(keyword ORDER BY n, keyword) AS signature FROM sub GROUP BY doc_id
) GROUP BY signature
"""

SIGNATURE_PEERS_SQL = f"""{_SUBSTRING}
SELECT doc_id, signature, (count(*) OVER (PARTITION BY signature) - 1)::BIGINT AS peers FROM sig
"""

TIE_REPORT_SQL = f"""{_SUBSTRING},
top AS (
  SELECT doc_id, list(keyword ORDER BY keyword) AS t FROM (
    SELECT doc_id, keyword, n, max(n) OVER (PARTITION BY doc_id) AS m FROM wc
  ) WHERE n = m GROUP BY doc_id
),
dropped AS (
  SELECT doc_id, list(keyword ORDER BY keyword) AS d FROM (
    SELECT doc_id, keyword, n, max(keyword) OVER (PARTITION BY doc_id, n) AS last FROM sub
  ) WHERE keyword <> last GROUP BY doc_id
),
both_ AS (
  SELECT coalesce(top.doc_id, dropped.doc_id) AS doc_id,
         CASE WHEN len(top.t) > 1 THEN top.t ELSE []::VARCHAR[] END AS top_tied,
         coalesce(dropped.d, []::VARCHAR[]) AS dropped
  FROM top FULL OUTER JOIN dropped ON top.doc_id = dropped.doc_id
)
SELECT doc_id, top_tied, dropped FROM both_ WHERE len(top_tied) > 0 OR len(dropped) > 0
"""

# Word counts of every visible file version, and consecutive visible versions.
_VERSIONS = """
vis AS (
  SELECT * FROM doc_files
  WHERE NOT deleted AND NOT (starts_with(name, '_') OR starts_with(name, '.')) AND dir = root
),
pairs AS (
  SELECT path, lag(version) OVER w AS from_version, version AS to_version,
         lag(file_id) OVER w AS from_file, file_id AS to_file
  FROM vis WINDOW w AS (PARTITION BY path ORDER BY version)
  QUALIFY from_version IS NOT NULL
),
vlines AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, text FROM doc_lines)"""

VERSION_COUNT_DELTAS_SQL = f"""
WITH {_VERSIONS},
vwords AS (
  SELECT file_id, unnest(string_split(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), ' ')) AS word
  FROM vlines WHERE text IS NOT NULL AND file_id IN (SELECT file_id FROM vis)
),
vc AS (
  SELECT file_id, word AS keyword, count(*) AS n FROM vwords
  WHERE word IN ('education', 'politics', 'sports', 'agriculture') GROUP BY 1, 2
),
kw(keyword) AS (VALUES ('education'), ('politics'), ('sports'), ('agriculture'))
SELECT p.path, p.from_version, p.to_version, kw.keyword,
       coalesce(a.n, 0)::BIGINT AS from_n, coalesce(b.n, 0)::BIGINT AS to_n,
       (coalesce(b.n, 0) - coalesce(a.n, 0))::BIGINT AS delta
FROM pairs p CROSS JOIN kw
LEFT JOIN vc a ON a.file_id = p.from_file AND a.keyword = kw.keyword
LEFT JOIN vc b ON b.file_id = p.to_file AND b.keyword = kw.keyword
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

VERSION_SIGNATURE_CHANGES_SQL = f"""
WITH RECURSIVE {_VERSIONS},
kw(i, k) AS (VALUES (1, 'education'), (2, 'politics'), (3, 'sports'), (4, 'agriculture')),
tok AS (
  SELECT file_id, unnest(regexp_split_to_array(lower(replace(text, 'İ', 'i' || chr(775))), '[ \\t\\n\\r\\f]+')) AS t
  FROM vlines WHERE text IS NOT NULL AND file_id IN (SELECT file_id FROM vis)
),
step(file_id, t, i, hit) AS (
  SELECT file_id, t, 1, CAST(NULL AS VARCHAR) FROM tok WHERE regexp_matches(t, 'education|politics|sports|agriculture')
  UNION ALL
  SELECT file_id, CASE WHEN contains(t, k) THEN regexp_replace(t, k, '') ELSE t END,
         CASE WHEN contains(t, k) THEN i ELSE i + 1 END, CASE WHEN contains(t, k) THEN k END
  FROM step JOIN kw USING (i)
),
vs AS (SELECT file_id, hit AS keyword, count(*) AS n FROM step WHERE hit IS NOT NULL GROUP BY 1, 2),
vsig AS (
  SELECT file_id, list(keyword ORDER BY n, keyword) AS signature
  FROM (SELECT file_id, n, max(keyword) AS keyword FROM vs GROUP BY file_id, n) GROUP BY file_id
)
SELECT p.path, p.from_version, p.to_version,
       coalesce(a.signature, []::VARCHAR[]) AS from_signature,
       coalesce(b.signature, []::VARCHAR[]) AS to_signature,
       coalesce(a.signature, []::VARCHAR[]) <> coalesce(b.signature, []::VARCHAR[]) AS changed
FROM pairs p LEFT JOIN vsig a ON a.file_id = p.from_file LEFT JOIN vsig b ON b.file_id = p.to_file
"""

DOMINANT_RESUME_FROM_WINNERS_SQL = f"""
WITH {_STAGE}
{_ELIGIBLE.strip()},
runs_ok AS (
  SELECT run_id FROM runs JOIN saved_stages USING (run_id) WHERE job = 'dominant' AND w AND NOT wh
)
SELECT run_id, split_part(split_part(l, chr(9), 1), '-', 1) AS keyword, count(*)::BIGINT AS n_docs
FROM st
WHERE stage = 'winners' AND l <> '' AND contains(l, chr(9)) AND contains(split_part(l, chr(9), 1), '-')
  AND run_id IN (SELECT run_id FROM runs_ok)
GROUP BY 1, 2
"""

SAME_RANK_RESUME_FROM_PROFILES_SQL = f"""
WITH profiles AS ({PARSE_SAVED_PROFILES_SQL}),
{_ELIGIBLE.strip()},
runs_ok AS (
  SELECT run_id FROM runs JOIN saved_stages USING (run_id) WHERE job = 'same_rank' AND p AND NOT sh
),
sig AS (
  SELECT run_id, doc_id, list(keyword ORDER BY n, keyword) AS signature FROM (
    SELECT run_id, doc_id, n, max(keyword) AS keyword FROM profiles
    WHERE run_id IN (SELECT run_id FROM runs_ok) GROUP BY run_id, doc_id, n
  ) GROUP BY run_id, doc_id
)
SELECT run_id, signature, count(*)::BIGINT AS n_docs FROM sig GROUP BY run_id, signature
"""

COMBINED_ARCHIVE_DOMINANT_REPORT_SQL = f"""{_COUNTS},
arch_all AS ({PARSE_SAVED_COUNTS_SQL}),
ok AS (SELECT run_id FROM runs WHERE status = 'succeeded' AND job = 'dominant' AND keyword_set_id = 1),
arch AS (
  SELECT doc_id, keyword, n FROM (
    SELECT *, max(run_id) OVER (PARTITION BY doc_id) AS last FROM arch_all WHERE run_id IN (SELECT run_id FROM ok)
  ) WHERE run_id = last
),
all_ AS (SELECT doc_id, keyword, n, 0 AS a FROM counts UNION ALL SELECT doc_id, keyword, n, 1 FROM arch),
win AS (SELECT *, row_number() OVER (PARTITION BY a, doc_id ORDER BY n DESC, keyword) AS r FROM all_)
SELECT keyword, count(*)::BIGINT AS n_docs, sum(a)::BIGINT AS archived_docs FROM win WHERE r = 1 GROUP BY keyword
"""

EXPORT_COUNTS_TEXT_SQL = f"""
SELECT doc_id, keyword, doc_id || '/' || keyword || chr(9) || n AS line FROM ({WHOLE_WORD_COUNTS_SQL})
"""

EXPORT_WINNERS_TEXT_SQL = f"""
SELECT doc_id, keyword || '-' || n || chr(9) || keyword || '-' || n AS line FROM ({DOMINANT_KEYWORD_SQL})
"""

EXPORT_PROFILES_TEXT_SQL = f"""{_SUBSTRING}
SELECT doc_id, doc_id || chr(9) || string_agg(keyword || '-' || n || ',', '' ORDER BY keyword) AS line
FROM sub GROUP BY doc_id
"""

EXPORT_HISTOGRAMS_TEXT_SQL = f"""
SELECT 'winner_histogram' AS stage, keyword AS label, keyword || chr(9) || n_docs AS line
FROM ({DOMINANT_REPORT_SQL})
UNION ALL
SELECT 'signature_histogram', array_to_string(signature, ',') || ',',
       array_to_string(signature, ',') || ',' || chr(9) || n_docs
FROM ({SAME_RANK_REPORT_SQL})
"""

COUNTS_UPSERT_SQL = f"""{_COUNTS}
SELECT counts.doc_id AS path, keyword, n, cur.version FROM counts JOIN cur ON cur.path = counts.doc_id
"""

DOMINANT_LABEL_AGREEMENT_SQL = f"""
WITH consensus AS ({TOPIC_LABEL_CONSENSUS_SQL}),
winners AS ({DOMINANT_KEYWORD_SQL}),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY version DESC) AS rn FROM doc_files
  ) WHERE rn = 1 AND NOT deleted AND NOT (starts_with(name, '_') OR starts_with(name, '.')) AND dir = root
)
SELECT c.topic, count(*)::BIGINT AS docs,
       sum(CASE WHEN w.keyword = c.topic THEN 1 ELSE 0 END)::BIGINT AS agree,
       sum(CASE WHEN w.keyword = c.topic THEN 1 ELSE 0 END) / count(*) AS rate
FROM cur JOIN consensus c USING (file_id)
LEFT JOIN winners w ON w.doc_id = cur.path
WHERE c.topic IN ('education', 'politics', 'sports', 'agriculture')
GROUP BY c.topic
"""

_PARTS = """
WITH RECURSIVE kw(i, k) AS (VALUES (1, 'tion'), (2, 'the'), (3, 'ent'), (4, 'ing')),
tok AS (SELECT {id} AS d, unnest(regexp_split_to_array(lower({text}), '[ \\t\\n\\r\\f]+')) AS t FROM {table}),
step(d, t, i, hit) AS (
  SELECT d, t, 1, CAST(NULL AS VARCHAR) FROM tok WHERE regexp_matches(t, 'tion|the|ent|ing')
  UNION ALL
  SELECT d, CASE WHEN contains(t, k) THEN regexp_replace(t, k, '') ELSE t END,
         CASE WHEN contains(t, k) THEN i ELSE i + 1 END, CASE WHEN contains(t, k) THEN k END
  FROM step JOIN kw USING (i)
),
c AS (SELECT d, hit AS keyword, count(*) AS n FROM step WHERE hit IS NOT NULL GROUP BY 1, 2),
sig AS (
  SELECT d, list(keyword ORDER BY n, keyword) AS signature
  FROM (SELECT d, n, max(keyword) AS keyword FROM c GROUP BY d, n) GROUP BY d
)
SELECT signature, count(*)::BIGINT AS n_docs FROM sig GROUP BY signature
"""

DOCUMENTS_SAME_RANK_PARTS_SQL = _PARTS.format(id="doc_id", text="text", table="documents")
PAGES_SAME_RANK_PARTS_SQL = _PARTS.format(id="page_id", text="html", table="pages")

# Lines with a byte-order mark removed from each file's first line.
_FIXED_LINES = """
first AS (SELECT file_id, min(line_no) AS f FROM doc_lines GROUP BY file_id),
fixed AS (
  SELECT l.file_id, l.line_no,
         CASE WHEN l.line_no = first.f AND starts_with(l.text, chr(65279)) THEN substr(l.text, 2) ELSE l.text END AS text
  FROM lines l JOIN first USING (file_id) WHERE l.text IS NOT NULL
)"""

CORPUS_SCAN_SQL = f"""
WITH {_CORPUS},
{_FIXED_LINES},
parts AS (
  SELECT cur.path AS doc_id, fixed.file_id, fixed.line_no, string_split(fixed.text, chr(13)) AS ps
  FROM fixed JOIN cur USING (file_id)
),
numbered AS (SELECT doc_id, file_id, line_no, ps, unnest(generate_series(1, len(ps))) AS i FROM parts)
SELECT doc_id, file_id, line_no, (i - 1)::INTEGER AS piece, ps[i] AS text
FROM numbered WHERE NOT (i = len(ps) AND i > 1 AND ps[i] = '')
"""

WHITESPACE_TOKEN_COUNTS_SQL = f"""
WITH {_CORPUS},
{_FIXED_LINES},
tok AS (
  SELECT cur.path AS doc_id,
         unnest(regexp_split_to_array(lower(replace(fixed.text, 'İ', 'i' || chr(775))), '[ \\t\\n\\r\\f]+')) AS token
  FROM fixed JOIN cur USING (file_id)
)
SELECT doc_id, token, count(*)::BIGINT AS n FROM tok WHERE token <> '' GROUP BY doc_id, token
"""

_VALID_SETS = f"""
val AS ({KEYWORD_SET_VALIDATION_SQL}),
modes AS (
  SELECT set_id, bool_and(mode IN ('word', 'both')) AS w, bool_and(mode IN ('substring', 'both')) AS s
  FROM keyword_sets GROUP BY set_id
),
set_kw AS (
  SELECT ks.set_id, lower(ks.keyword) AS k,
         row_number() OVER (PARTITION BY ks.set_id ORDER BY ks.position) AS i, m.w, m.s
  FROM keyword_sets ks JOIN val USING (set_id) JOIN modes m USING (set_id) WHERE val.valid
)"""

MULTI_SET_DOMINANT_REPORT_SQL = f"""
WITH {_CORPUS},
{_VALID_SETS.strip()},
c AS (
  SELECT set_kw.set_id, words.doc_id, set_kw.k AS keyword, count(*) AS n
  FROM words JOIN set_kw ON words.word = set_kw.k WHERE set_kw.w GROUP BY 1, 2, 3
)
SELECT set_id, keyword, count(*)::BIGINT AS n_docs FROM (
  SELECT *, row_number() OVER (PARTITION BY set_id, doc_id ORDER BY n DESC, keyword) AS r FROM c
) WHERE r = 1 GROUP BY set_id, keyword
"""

MULTI_SET_SAME_RANK_REPORT_SQL = f"""
WITH RECURSIVE {_CORPUS},
{_VALID_SETS.strip()},
kw AS (SELECT set_id, i, k FROM set_kw WHERE s),
tok AS (
  SELECT row_number() OVER () AS tid, doc_id, t FROM (
    SELECT cur.path AS doc_id,
           unnest(regexp_split_to_array(lower(replace(lines.text, 'İ', 'i' || chr(775))), '[ \\t\\n\\r\\f]+')) AS t
    FROM lines JOIN cur USING (file_id) WHERE lines.text IS NOT NULL
  )
),
start_ AS (SELECT DISTINCT kw.set_id, tok.tid, tok.doc_id, tok.t FROM tok JOIN kw ON contains(tok.t, kw.k)),
step(set_id, tid, doc_id, t, i, hit) AS (
  SELECT set_id, tid, doc_id, t, 1, CAST(NULL AS VARCHAR) FROM start_
  UNION ALL
  SELECT step.set_id, tid, doc_id,
         CASE WHEN contains(t, k) THEN regexp_replace(t, k, '') ELSE t END,
         CASE WHEN contains(t, k) THEN step.i ELSE step.i + 1 END,
         CASE WHEN contains(t, k) THEN k END
  FROM step JOIN kw ON kw.set_id = step.set_id AND kw.i = step.i
),
c AS (SELECT set_id, doc_id, hit AS keyword, count(*) AS n FROM step WHERE hit IS NOT NULL GROUP BY 1, 2, 3),
sig AS (
  SELECT set_id, doc_id, list(keyword ORDER BY n, keyword) AS signature
  FROM (SELECT set_id, doc_id, n, max(keyword) AS keyword FROM c GROUP BY 1, 2, 3) GROUP BY set_id, doc_id
)
SELECT set_id, signature, count(*)::BIGINT AS n_docs FROM sig GROUP BY set_id, signature
"""

STREAM_KEYWORD_COUNTS_SQL = f"""
WITH {_VERSIONS},
vwords AS (
  SELECT file_id, unnest(string_split(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), ' ')) AS word
  FROM vlines WHERE text IS NOT NULL
)
SELECT vwords.file_id, vis.path, word AS keyword, count(*)::BIGINT AS n
FROM vwords JOIN vis USING (file_id)
WHERE word IN ('education', 'politics', 'sports', 'agriculture') GROUP BY 1, 2, 3
"""

STREAM_HOURLY_KEYWORD_HITS_SQL = """
WITH vis AS (
  SELECT * FROM doc_files
  WHERE NOT deleted AND NOT (starts_with(name, '_') OR starts_with(name, '.')) AND dir = root
),
dl AS (SELECT DISTINCT ON (file_id, line_no) * FROM doc_lines ORDER BY file_id, line_no, ingested_at),
r AS (SELECT dl.*, date_trunc('hour', vis.modified_at) AS ws FROM dl JOIN vis USING (file_id)),
ok AS (SELECT * FROM r WHERE epoch(ingested_at) - (epoch(ws) + 3600) <= 6 * 3600),
w AS (
  SELECT ws, unnest(string_split(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), ' ')) AS word
  FROM ok WHERE text IS NOT NULL
)
SELECT ws AS window_start, word AS keyword, count(*)::BIGINT AS hits
FROM w WHERE word IN ('education', 'politics', 'sports', 'agriculture') GROUP BY 1, 2
"""

_AFTER_LAST_TAB = "regexp_extract(l, '^.*\\t([^\\t]*)$', 1)"
_BEFORE_LAST_TAB = "regexp_extract(l, '^(.*)\\t[^\\t]*$', 1)"
_FIRST = "split_part(l, chr(9), 1)"

STAGE_CONSISTENCY_CHECK_SQL = f"""
WITH counts AS ({PARSE_SAVED_COUNTS_SQL}),
hist AS ({PARSE_SAVED_HISTOGRAMS_SQL}),
{_STAGE.strip().rstrip(',')},
checked AS (
  SELECT run_id, stage, part_file, line_no,
    CASE stage
      WHEN 'counts' THEN contains(l, chr(9)) AND contains({_BEFORE_LAST_TAB}, '/')
           AND regexp_extract({_BEFORE_LAST_TAB}, '^.*/([^/]*)$', 1) <> ''
           AND {_int(_AFTER_LAST_TAB)} IS NOT NULL
      WHEN 'winners' THEN contains(l, chr(9)) AND contains({_FIRST}, '-')
           AND {_int(f"substr({_FIRST}, strpos({_FIRST}, '-') + 1)")} IS NOT NULL
      WHEN 'profiles' THEN contains(l, chr(9)) AND len(list_filter(
             list_filter(string_split({_AFTER_LAST_TAB}, ','), lambda x: x <> ''),
             lambda x: NOT (contains(x, '-') AND split_part(x, '-', 1) <> ''
                            AND {_int("substr(x, strpos(x, '-') + 1)")} IS NOT NULL))) = 0
      ELSE contains(l, chr(9)) AND {_int(_AFTER_LAST_TAB, low=0)} IS NOT NULL
    END AS ok
  FROM st WHERE l <> ''
),
present AS (
  SELECT run_id, bool_or(stage = 'counts') AS c,
         bool_or(stage IN ('winners', 'profiles')) AS m,
         bool_or(stage IN ('winner_histogram', 'signature_histogram')) AS h
  FROM stage_lines GROUP BY run_id
),
cd AS (SELECT run_id, count(DISTINCT doc_id) AS docs FROM counts GROUP BY run_id),
bad AS (SELECT run_id, count(*) AS b FROM checked WHERE NOT ok GROUP BY run_id),
mid AS (SELECT run_id, count(*) AS m FROM checked WHERE ok AND stage IN ('winners', 'profiles') GROUP BY run_id),
hd AS (SELECT run_id, sum(n_docs) AS d FROM hist GROUP BY run_id),
jc AS (SELECT counts.*, runs.job FROM counts JOIN runs USING (run_id)),
dom AS (
  SELECT run_id, [keyword] AS signature, count(*) AS n_docs FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, doc_id ORDER BY n DESC, keyword) AS r
    FROM jc WHERE job = 'dominant'
  ) WHERE r = 1 GROUP BY run_id, keyword
),
rnk AS (
  SELECT run_id, signature, count(*) AS n_docs FROM (
    SELECT run_id, doc_id, list(keyword ORDER BY n, keyword) AS signature FROM (
      SELECT run_id, doc_id, n, max(keyword) AS keyword FROM jc WHERE job = 'same_rank' GROUP BY 1, 2, 3
    ) GROUP BY run_id, doc_id
  ) GROUP BY run_id, signature
),
recomputed AS (SELECT * FROM dom UNION ALL SELECT * FROM rnk),
diff AS (
  SELECT coalesce(a.run_id, b.run_id) AS run_id, count(*) AS n
  FROM recomputed a FULL OUTER JOIN hist b
    ON a.run_id = b.run_id AND a.signature = b.signature AND a.n_docs = b.n_docs
  WHERE a.run_id IS NULL OR b.run_id IS NULL
  GROUP BY 1
)
SELECT runs.run_id,
  CASE WHEN coalesce(present.c, false) THEN coalesce(cd.docs, 0) END::BIGINT AS counts_docs,
  coalesce(bad.b, 0)::BIGINT AS bad_lines,
  mid.m::BIGINT AS middle_lines,
  hd.d::BIGINT AS histogram_docs,
  CASE WHEN coalesce(present.c, false) AND coalesce(present.h, false) THEN coalesce(diff.n, 0) = 0 END AS matches,
  coalesce(present.c AND present.m AND present.h, false) AS complete
FROM runs
LEFT JOIN present USING (run_id) LEFT JOIN cd USING (run_id) LEFT JOIN bad USING (run_id)
LEFT JOIN mid USING (run_id) LEFT JOIN hd USING (run_id) LEFT JOIN diff USING (run_id)
"""

DIRECTORY_SAME_RANK_REPORT_SQL = f"""{_SUBSTRING}
SELECT cur.root, sig.signature, count(*)::BIGINT AS n_docs
FROM sig JOIN cur ON cur.path = sig.doc_id GROUP BY cur.root, sig.signature
"""

KEYWORD_SUGGESTIONS_SQL = f"""
WITH {_CORPUS},
won AS (SELECT doc_id, keyword FROM ({DOMINANT_KEYWORD_SQL})),
held AS (
  SELECT DISTINCT doc_id, keyword, word FROM words JOIN won USING (doc_id)
  WHERE word NOT IN ('', 'education', 'politics', 'sports', 'agriculture')
),
inside AS (SELECT keyword, word, count(*)::HUGEINT AS a FROM held GROUP BY ALL),
anywhere AS (SELECT word, count(*)::HUGEINT AS t FROM held GROUP BY ALL),
sizes AS (SELECT keyword, count(*)::HUGEINT AS n_in, (SELECT count(*) FROM won) - count(*) AS n_out FROM won GROUP BY keyword),
rated AS (
  SELECT *, a * greatest(n_out, 1) - (t - a) * n_in AS lead FROM inside JOIN anywhere USING (word) JOIN sizes USING (keyword)
)
SELECT keyword, place, word, a / n_in AS share_in, CASE WHEN n_out > 0 THEN (t - a) / n_out ELSE 0 END AS share_out FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY lead DESC, word) AS place FROM rated WHERE lead > 0
) WHERE place <= 20
"""

KEYWORD_LIST_SEARCH_SQL = f"""
WITH {_CORPUS},
sets AS (
  SELECT DISTINCT set_id, lower(keyword) AS word FROM keyword_sets
  WHERE mode IN ('word', 'both') AND set_id IN (SELECT set_id FROM ({KEYWORD_SET_VALIDATION_SQL}) WHERE valid)
),
placed AS (
  SELECT path AS doc_id, line_no,
         unnest(string_split(lower(regexp_replace(lines.text, '[^A-Za-z]+', ' ', 'g')), ' ')) AS word
  FROM lines JOIN cur USING (file_id) WHERE text IS NOT NULL
),
counts AS (SELECT doc_id, word, count(*) AS n, min(line_no) AS first_line FROM placed WHERE word <> '' GROUP BY ALL),
sizes AS (SELECT doc_id, sum(n) AS w FROM counts GROUP BY ALL),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY ALL)
SELECT set_id, doc_id, count(*)::INT AS matched, min(first_line) AS first_line,
       sum(n / w * ln((SELECT count(*) FROM sizes) / d)) AS score
FROM sets JOIN counts USING (word) JOIN sizes USING (doc_id) JOIN spread USING (word) GROUP BY set_id, doc_id
"""

VOCABULARY_SQL = f"""
WITH {_CORPUS},
held AS (
  SELECT DISTINCT root, strftime(modified_at, '%Y-%m') AS month, path AS doc_id, word
  FROM words JOIN cur ON cur.path = words.doc_id WHERE word <> ''
)
SELECT root, month, count(DISTINCT doc_id) AS docs, count(DISTINCT word) AS words
FROM held GROUP BY GROUPING SETS ((root, month), (root), (month), ()) HAVING count(*) > 0
"""

ORDERED_WORD_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY encode(doc_id || '/' || token)) AS position, doc_id || '/' || token || chr(9) || n AS line
FROM ({LETTER_TOKEN_COUNTS_SQL})
"""

ARCHIVE_REPAIR_SQL = f"""
{_COUNTS_LINES},
spoiled AS (
  SELECT run_id FROM c WHERE NOT has_tab OR NOT contains(key, '/')
  UNION SELECT run_id FROM good WHERE keyword = '' OR n IS NULL
),
kinds AS (
  SELECT DISTINCT run_id, stage FROM runs JOIN stage_lines USING (run_id)
  WHERE stage = CASE job WHEN 'dominant' THEN 'winner_histogram' ELSE 'signature_histogram' END
    AND run_id IN (SELECT run_id FROM saved) AND run_id NOT IN (SELECT run_id FROM spoiled)
),
winners AS (
  SELECT run_id, [arg_min(keyword, (-n, keyword))] AS signature
  FROM saved JOIN kinds USING (run_id) WHERE stage = 'winner_histogram' GROUP BY run_id, doc_id
),
one_per_count AS (SELECT run_id, doc_id, n, max(keyword) AS keyword FROM saved GROUP BY ALL),
orders AS (
  SELECT run_id, list(keyword ORDER BY n) AS signature
  FROM one_per_count JOIN kinds USING (run_id) WHERE stage = 'signature_histogram' GROUP BY run_id, doc_id
),
fixed AS (
  SELECT run_id, signature, count(*) AS right_docs FROM (FROM winners UNION ALL FROM orders) GROUP BY ALL
),
kept AS (SELECT run_id, signature, n_docs AS saved_docs FROM ({PARSE_SAVED_HISTOGRAMS_SQL}) JOIN kinds USING (run_id, stage))
SELECT run_id, signature, coalesce(saved_docs, 0) AS saved_docs, coalesce(right_docs, 0) AS right_docs
FROM kept FULL JOIN fixed USING (run_id, signature)
"""
