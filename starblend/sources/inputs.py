"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.operators.joins import lookup
from starblend.operators.ranking import with_position
from starblend.reporting import log_metrics
from starblend.sources.files import Location
from starblend.sources.schemas import TABLE_SCHEMAS, require_columns
from starblend.sources.scratch import materialize

# A review is complete when all of these columns are populated.
REQUIRED_COLUMNS = ("user_id", "parent_asin", "rating", "text")
# The stop word list becomes part of the text model, which every task holds in memory.
MAX_STOP_WORDS = 100_000


def has_rating() -> Column:
    """True where the rating is neither null nor NaN."""
    return F.col("rating").isNotNull() & ~F.isnan("rating")


def is_complete() -> Column:
    """True for reviews with a user, product, text and rating. Empty strings count as present."""
    return (
        F.isnotnull("user_id")
        & F.isnotnull("parent_asin")
        & F.isnotnull("text")
        & has_rating()
    )


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words, the fallback when none are provided."""
    log_metrics("stop words", used="Spark's English list")
    return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))


def _select_declared_columns(
    df: DataFrame, name: str, columns: Iterable[str]
) -> DataFrame:
    expected_types = {column: TABLE_SCHEMAS[name][column] for column in columns}
    require_columns(df, expected_types, name)
    return df.select(*expected_types)


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in a data directory, validating each against its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read a table unfiltered, selecting the given columns or all declared ones by default."""
        return _select_declared_columns(
            self._read(name), name, columns or TABLE_SCHEMAS[name]
        )

    def raw_reviews(self, *extra_cols: str) -> DataFrame:
        """Read all reviews, complete or not. Generate ``review_id`` in file order if absent."""
        df = self._read("reviews")
        if "review_id" in df.columns:
            return _select_declared_columns(
                df, "reviews", ("review_id", *REQUIRED_COLUMNS, *extra_cols)
            )
        df = _select_declared_columns(df, "reviews", (*REQUIRED_COLUMNS, *extra_cols))
        with_metadata = df.select(
            "*", F.col("_metadata.file_path").alias("file"), "_metadata.row_index"
        )
        files = with_position(self.files("reviews").select("file"), ["file"])
        review_id = (F.shiftleft("position", 32) + F.col("row_index")).alias(
            "review_id"
        )
        with_file_position = lookup(
            with_metadata, {"file": files}, row_key=["row_index"]
        )
        return with_file_position.select(review_id, *df.columns)

    def reviews(self, *extra_cols: str) -> DataFrame:
        """Return the complete reviews."""
        return self.raw_reviews(*extra_cols).where(is_complete())

    def ratings(self) -> DataFrame:
        """Materialize the complete reviews without text, for jobs that scan them repeatedly.

        The text column makes up most of the table, and even a null check requires reading it.
        """
        return materialize(self.reviews().drop("text"), "ratings")

    def deliveries(self, *extra_cols: str) -> DataFrame:
        """Return the complete reviews in the incremental feed, which may contain duplicates."""
        feed = self.table("new_reviews", "review_id", *REQUIRED_COLUMNS, *extra_cols)
        return feed.where(is_complete())

    def new_reviews(self, *extra_cols: str) -> DataFrame:
        """Return the complete reviews in the incremental feed, deduplicated by ``review_id``."""
        return self.deliveries(*extra_cols).dropDuplicates(["review_id"])

    def catalog(self) -> DataFrame:
        """Return product IDs and titles; a product may have several rows or none."""
        return self.table("product_meta", "parent_asin", "title")

    def stop_words(self) -> tuple[str, ...]:
        """Load the stop words table, falling back to Spark's English list if it does not exist."""
        if not Location(self.spark, self.path("stop_words")).exists():
            return english_stop_words()
        words = self.table("stop_words").dropna().take(MAX_STOP_WORDS + 1)
        if len(words) > MAX_STOP_WORDS:
            raise ValueError(f"stop_words holds more than {MAX_STOP_WORDS} words")
        return tuple(sorted(row.word for row in words))

    def files(self, *names: str) -> DataFrame:
        """List the path, length and modification time of the tables' files without opening them."""
        listing = self.spark.read.option("recursiveFileLookup", True).load(
            [self.path(name) for name in names], format="binaryFile"
        )
        return listing.selectExpr(
            "_metadata.file_path AS file", "length", "modificationTime"
        )

    def fingerprint(self, *names: str) -> str:
        """Hash the tables' file metadata for change detection."""
        return str(self.files(*names).agg(F.bit_xor(F.xxhash64("*"))).first()[0])

    def with_new_reviews(self) -> Inputs:
        """Return inputs that union the existing reviews with the incremental feed."""
        versions = {
            "reviews": self.fingerprint("reviews", "new_reviews"),
            "product_meta": self.fingerprint("product_meta"),
        }
        if self.deliveries().isEmpty():
            return self
        reviews = self.raw_reviews().unionByName(self.new_reviews())
        tables = {"reviews": reviews, "product_meta": self.catalog()}
        return DerivedInputs(
            self.spark, self.folder, tables, versions, self.stop_words()
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


@dataclass(frozen=True)
class DerivedInputs(Inputs):
    """Inputs backed by DataFrames, each with a version string that serves as its fingerprint."""

    tables: Mapping[str, DataFrame]
    versions: Mapping[str, str]
    ignored_words: Sequence[str]

    def stop_words(self) -> tuple[str, ...]:
        """Return the provided stop words, sorted."""
        return tuple(sorted(self.ignored_words))

    def fingerprint(self, *names: str) -> str:
        """Concatenate the tables' versions for change detection."""
        return " ".join(self.versions[name] for name in names)

    def _read(self, name: str) -> DataFrame:
        return self.tables[name]
