"""Predefined corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``. A public ``*_SQL`` constant is the DuckDB reference query for the job above it.
The tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.llm.decontamination import flag_contaminated
from starblend.llm.jaccard_join import JaccardSettings, similarity_components
from starblend.llm.language_model import score_corpus
from starblend.llm.licenses import LicenseModel
from starblend.llm.line_dedup import apply_bitmaps, keep_bitmaps
from starblend.llm.mixing import MixtureSettings, plan_mixture
from starblend.llm.passages import find_duplicate_passages, remove_passages
from starblend.llm.quality import QualityModel
from starblend.llm.top_k import quantize, top_inner_products
from starblend.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.7

# Mixture for the predefined jobs: a corpus-sized token budget, using each document at most twice.
TRAINING_MIX = MixtureSettings(
    domains={
        **{f"src{number}": "reference" for number in range(10, 15)},
        **{f"src{number}": "books" for number in range(15, 20)},
    },
    default_domain="web",
    domain_weights={"web": 0.5, "reference": 0.3, "books": 0.2},
    language_weights={"en": 5, "de": 2, "fr": 2, "es": 1},
    max_epochs=2,
)

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"""
    SELECT doc_id, coalesce(regexp_extract_all({_LOWER_SQL.format("text")}, '[^ \t-\r]+'), []) AS w
    FROM documents WHERE doc_id IS NOT NULL"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score every document."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = ToxicityModel.fit(documents, labels.where(~is_held_out)).score(documents)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, items)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score and keep/drop decision for each document, without using labels."""
    documents = read_table(spark, data_dir, "documents")
    return QualityModel.fit(documents).score(documents)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near-duplicates of earlier passages."""
    documents = read_table(spark, data_dir, "documents")
    return remove_passages(documents, find_duplicate_passages(documents))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan document sampling to meet the token share of each domain, language and source."""
    return plan_mixture(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families declared in each document."""
    documents = read_table(spark, data_dir, "documents")
    return LicenseModel.fit(documents).scan(documents)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    settings = JaccardSettings(shingle_words=3, min_percent=90)
    return similarity_components(read_table(spark, data_dir, "documents"), settings)


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS ({_WORDS_SQL}),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_bitmaps(documents, keep_bitmaps(documents)).select(
        "document.doc_id",
        "n_lines",
        (F.col("n_lines") - F.size("kept_lines")).alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"),
    )


_TRIMMED_LINE_SQL = r"regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
DEDUPLICATED_LINES_SQL = f"""
WITH parts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents WHERE doc_id IS NOT NULL),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS i FROM parts),
keyed AS (SELECT *, {_LOWER_SQL.format(_TRIMMED_LINE_SQL)} AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Stupid Backoff trigram model trained on all other documents."""
    return score_corpus(read_table(spark, data_dir, "documents"))


LANGUAGE_MODEL_SCORES_SQL = f"""
WITH words AS ({_WORDS_SQL}),
tokens AS (SELECT doc_id, unnest(w) AS w, generate_subscripts(w, 1) AS i FROM words),
grams AS (
    SELECT *, lag(w) OVER text AS v, lag(w, 2) OVER text AS u
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY i)),
elsewhere AS (
    SELECT doc_id, i,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
        count(*) OVER (PARTITION BY v, w) - count(*) OVER (PARTITION BY v, w, doc_id) AS c2,
        count(*) OVER (PARTITION BY u, v, w) - count(*) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM grams),
scored AS (
    SELECT doc_id, CASE WHEN i > 2 AND c3 > 0 THEN 3 WHEN i > 1 AND c2 > 0 THEN 2 ELSE 1 END AS n,
        least(i, 3) AS longest,
        [(c1 + 1) / (c0 + 1), c2 / lag(c1) OVER text, c3 / lag(c2) OVER text] AS frequencies
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY i))
SELECT doc_id, count(n) AS n_words,
    coalesce(sum(log10(frequencies[n] * pow(0.4, longest - n))), 0) AS log10_score,
    [count(*) FILTER (n = 1), count(*) FILTER (n = 2), count(*) FILTER (n = 3)] AS matches,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM words LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, quantized to 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""
