"""End-to-end jobs that run each operator on a directory of tables with production parameters.

Each ``_SQL`` constant that follows a job is a DuckDB reference query for its output, or for the
model-independent part of that output. The tests compare the job against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from stowage.jobs.dataset import source
from stowage.llm import quality_rules
from stowage.llm.jaccard import jaccard_components
from stowage.llm.language_model import score_texts, fit_unigram_model
from stowage.llm.licenses import scan_licenses
from stowage.llm.line_dedup import drop_repeated_runs
from stowage.llm.mixing import mix_sources
from stowage.llm.piece_model import PieceModel
from stowage.llm.quality_classifier import fit_neighbours, score_quality
from stowage.llm.sentence_pieces import encode
from stowage.llm.top_k import quantize, top_k_inner_products
from stowage.llm.toxicity import fit_toxicity, score_toxicity

# Each source's share of the mixture is proportional to the square root of its size.
MIXING_TEMPERATURE = 2.0

# Key phrases whose count and positions are included in the licence report.
_BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def _in_fold(fold: int) -> Column:
    """Check whether a row hashes to the given fold out of five. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(0).alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product."""
    vector = quantize(col("embedding"), 64).alias("vector")
    vectors = source(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return jaccard_components(source(spark, data_dir, "documents"), 4, 0.85)


_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
    FROM texts WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n AS n_shingles, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_rows
FROM sizes JOIN components USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with the k-NN classifier, holding out one of five folds."""
    docs = source(spark, data_dir, "documents")
    labels = source(spark, data_dir, "labels").where(~_in_fold(0))
    model = fit_neighbours(docs, labels.select("doc_id", col("quality").alias("label")))
    return _select_predictions(score_quality(docs, model), 0.3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score texts with context-tree weighting and a unigram baseline, holding out one fold."""
    docs = source(spark, data_dir, "documents")
    docs = docs.select("doc_id", _in_fold(1).alias("held_out"), "text")
    is_training = ~col("held_out")
    baseline, train_tokens = fit_unigram_model(docs, is_training)
    return score_texts(docs, is_training, beside=[baseline]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


WORD_BASELINE_SQL = rf"""
WITH texts AS (
    SELECT doc_id,
           -- CRC-32, taken bit by bit over the digits of the id.
           xor(list_reduce(
               list_prepend(4294967295, flatten(list_transform(
                   string_split(doc_id::VARCHAR, ''),
                   lambda digit: [(ascii(digit) >> place) & 1 FOR place IN range(8)]))),
               lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384)
           ), 4294967295) % 5 = 1 AS held_out,
           list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), '') AS w
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(w) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, their positions and the best match score."""
    scanned = scan_licenses(
        source(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False
    )
    notices = col("notices")
    base_notices = F.filter(
        notices, lambda notice: notice["phrase"].isin(*_BASE_PHRASES)
    )

    def format_labels(matched_notices: Column) -> Column:
        return array_join(sort_array(array_distinct(matched_notices["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["first_word"]).alias("first_word"),
        array_max(base_notices["first_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


BASE_LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), scanned AS (
    SELECT doc_id, len(w) AS n_words, list_filter(list_transform(range(len(w)), lambda i: {{
        'place': i,
        'label': CASE WHEN w[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                      WHEN w[i + 1:i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                      WHEN w[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
    }}), lambda hit: hit.label IS NOT NULL) AS hits
    FROM texts
)
SELECT doc_id, n_words, len(hits) AS n_base, hits[1].place AS first_word,
       hits[-1].place AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([hit.label FOR hit IN hits])), ','), '')
           AS base_labels
FROM scanned
"""


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each text with the default SentencePiece model and check that it round-trips."""
    encoded = encode(
        source(spark, data_dir, "documents").select("doc_id", "text"), PieceModel()
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled mixture the size of the corpus, with large sources down-weighted."""
    return mix_sources(
        source(spark, data_dir, "documents"), temperature=MIXING_TEMPERATURE
    )


def _load_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.build_rule_results(
        source(spark, data_dir, "documents").select("doc_id", "text")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rule results and apply the minimal and standard policies to each document."""
    return quality_rules.apply_policy(_load_rule_results(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.MINIMAL.broken_bits() != 0).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


_FAILED_BITS_SQL = " + ".join(
    f"({r.fails_when})::BIGINT * {r.mask}" for r in quality_rules.RULES
)

RULE_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           [l FOR l IN string_split(t, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS ls
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS place,
           unnest(list_transform(range(1, len(w) - 3), lambda i: w[i:i + 4])) AS words
    FROM texts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(5) steps(step) GROUP BY ALL
), measured AS (
    SELECT doc_id, len(w) AS n_words,
           length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
           len(ls) - len(list_distinct(ls)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(ls) AS n_lines, len(regexp_extract_all(t, '!')) AS n_exclamations,
           len(regexp_extract_all(t, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(t, '\p{{Lu}}')) AS n_capitals
    FROM texts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *, {_FAILED_BITS_SQL} AS failed_bits FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_bits & {quality_rules.STANDARD.mask} = 0 AS kept, failed_bits,
       '{quality_rules.STANDARD.version}' AS policy_version
FROM ledger
"""


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule in the standard policy, count the documents rejected by that rule alone."""
    return quality_rules.compute_ablations(_load_rule_results(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with positive-unlabelled learning, holding out one of five folds.

    Negative labels are used only to estimate the class prior.
    """
    docs = source(spark, data_dir, "documents")
    labels = source(spark, data_dir, "labels").where(~_in_fold(0))
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    model = fit_toxicity(docs.where(~_in_fold(0)), labels.where(is_toxic), prior)
    return _select_predictions(score_toxicity(docs, model), 0.5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each span of three lines or fifty words that occurs earlier in the corpus."""
    return drop_repeated_runs(
        source(spark, data_dir, "documents").select("doc_id", "text")
    )
