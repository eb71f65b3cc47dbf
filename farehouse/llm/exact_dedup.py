"""Exact deduplication as a stateful stream over an append-only Parquet table.

The state is keyed by the digest of the normalised text and stored in RocksDB. There is no
watermark, so it never expires. It holds no text, only the id and locator (file and row) of the
retained document and the locator of the first one seen. When a digest repeats, the new documents
and that first document are read back by locator and compared byte for byte to detect hash
collisions. This check runs once for all micro-batches of a run, since the duplicates in each one
may be spread across the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    length,
    lit,
    md5,
    replace,
    sha2,
    struct,
    unhex,
)

from farehouse.functions.columns import alias_columns
from farehouse.llm.frames import (
    WHITESPACE,
    join_auto_broadcast,
    join_bloom_filtered,
    join_skewed,
)
from farehouse.operators.frames import get_unique_column_name
from farehouse.storage import files
from farehouse.storage.scratch import (
    materialize,
    delete_materialized,
    create_scratch_dir,
)

TextNormalizer = Callable[[Column], Column]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Batches are few and large, so executors need not keep state stores open between them.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
    # Otherwise each partition's store preallocates megabytes of disk, even when nearly empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


class ExactDeduplicator:
    """Incrementally deduplicates a Parquet table, tracking which copy of each document to keep.

    Within a duplicate group, the text with the most code points before normalisation is kept. Ties
    are broken by smallest id (nulls last), then by file order. Null text is treated as empty. Each
    row is tracked separately, so exactly one of several identical rows is kept. Other columns are
    not read, and an empty table produces empty output.

    Args:
        source: a Parquet file or an append-only directory of them.
        folder: a shared directory for the state and the ledger. Reuse it to resume.
        normalise: applied before comparison. Texts with identical results are duplicates.
        digest: computes the state key. Hash collisions never cause different texts to be merged.
        batch_bytes: the approximate input size of one micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        normalise: TextNormalizer = without_whitespace,
        digest: TextNormalizer = sha256,
        batch_bytes: int = 1 << 40,
    ):
        self._spark = spark
        self._source = files.to_glob_pattern(source)
        self._folder = folder.rstrip("/")
        self._schema = spark.read.parquet(self._source).schema
        self._id_col = id_col
        self._text = coalesce(col(text_col).cast("string"), lit(""))
        self._normalise = normalise
        self._digest = digest(normalise(self._text))
        self._batch_bytes = batch_bytes

    def catch_up(self) -> ExactDeduplicator:
        """Process the files added since the last call. Call it again to recover from a crash."""
        reader = _create_rocksdb_session(self._spark).readStream.schema(self._schema)
        docs = reader.option("maxBytesPerTrigger", self._batch_bytes).parquet(
            self._source
        )
        (
            self._ledger_rows(docs)
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        self._compare_hits()
        return self

    def decisions(self) -> DataFrame:
        """Return each processed row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
        return self._outcomes().select(
            col("document.id").alias(self._id_col),
            "keep_id",
            "group_size",
            "kept",
            "digest",
        )

    def unique_rows(self) -> DataFrame:
        """Return the source table with all its columns, excluding the detected duplicates."""
        docs = self._table()
        key_col = get_unique_column_name(docs, "address")
        duplicates = self._outcomes().where("NOT kept")
        drop_keys = materialize(
            duplicates.select(_locator_join_key(col("document.locator")).alias(key_col))
        )
        keyed_docs = docs.withColumn(key_col, _locator_join_key(_row_locator(docs)))
        return join_bloom_filtered(keyed_docs, drop_keys, [key_col], "left_anti").drop(
            key_col
        )

    def _table(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)

    def _ledger_rows(self, docs: DataFrame) -> DataFrame:
        """Return a row per document, plus a state row with ``group_size`` per repeated digest."""
        doc_id = col(self._id_col)
        document = struct(
            *alias_columns(
                shortness=-length(self._text),
                nameless=doc_id.isNull(),
                id=doc_id,
                locator=_row_locator(docs),
            )
        )
        # Both branches below reuse this shuffle of narrow rows, so each text is hashed only once.
        doc_rows = docs.select(*alias_columns(digest=self._digest, document=document))
        doc_rows = doc_rows.repartition("document")
        state = (
            doc_rows.withColumn("seen", struct(current_timestamp(), "document.locator"))
            .groupBy("digest")
            .agg(
                *alias_columns(
                    document="min(document)", first="min(seen)", group_size="count(*)"
                )
            )
        )
        return state.where("group_size > 1").unionByName(
            doc_rows, allowMissingColumns=True
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        if files.exists(self._spark, f"{self._folder}/ledger/{batch_id}"):
            # The batch was written before a crash, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._publish(batch_df, "ledger", batch_id)

    def _compare_hits(self) -> None:
        """Detect hash collisions and write their digests under the last checked batch id.

        A batch is excluded from the results until it has been checked.
        """
        last_checked = max(self._numbers("collided"), default=-1)
        batch_ids = [
            batch_id for batch_id in self._numbers("ledger") if batch_id > last_checked
        ]
        if not batch_ids:
            return
        ledger = self._ledger(batch_ids)
        first_seen = ledger.where("group_size IS NOT NULL").select(
            "digest", "first.locator"
        )
        doc_rows = ledger.where("group_size IS NULL").select(
            "digest", "document.locator"
        )
        new_matches = join_auto_broadcast(
            doc_rows, first_seen.select("digest"), ["digest"], "left_semi"
        )
        candidates = materialize(new_matches.union(first_seen).distinct())
        distinct_texts = (
            self._with_content(candidates).select("digest", "content").distinct()
        )
        collisions = distinct_texts.groupBy("digest").count().where("count > 1")
        self._publish(collisions.select("digest"), "collided", max(batch_ids))
        delete_materialized(candidates)

    def _with_content(self, df: DataFrame) -> DataFrame:
        """Add normalised text to materialized rows by ``locator``, reading only the needed files."""
        paths = [path for (path,) in df.select("locator.file").distinct().collect()]
        docs = self._table()
        texts = docs.where(docs.metadataColumn("_metadata")["file_path"].isin(paths))
        texts = texts.select(
            *alias_columns(
                address=_locator_join_key(_row_locator(docs)), text=self._text
            )
        )
        df = df.withColumn("address", _locator_join_key(col("locator"))).drop("locator")
        joined = join_bloom_filtered(texts, df, ["address"], "inner")
        return joined.withColumn("content", self._normalise(col("text")))

    def _publish(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        """Write a batch atomically by staging it and renaming the directory."""
        staging_path = files.allocate_unique_path(self._folder, "draft-")
        df.write.parquet(staging_path)
        files.rename_folder(
            self._spark, staging_path, f"{self._folder}/{subdir}/{batch_id}"
        )

    def _numbers(self, subdir: str) -> list[int]:
        return sorted(
            map(int, files.list_folder(self._spark, f"{self._folder}/{subdir}"))
        )

    def _stored(
        self, subdir: str, batch_ids: Iterable[int], like: DataFrame
    ) -> DataFrame:
        paths = [f"{self._folder}/{subdir}/{batch_id}" for batch_id in batch_ids]
        return self._spark.read.schema(like.schema).parquet(*paths)

    def _ledger(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._stored("ledger", batch_ids, like=self._ledger_rows(self._table()))

    def _outcomes(self) -> DataFrame:
        checked_batch_ids = self._numbers("collided")
        ledger = self._ledger(range(max(checked_batch_ids, default=-1) + 1))
        collisions = self._stored(
            "collided", checked_batch_ids, like=ledger.select("digest")
        )
        doc_rows = ledger.where("group_size IS NULL").select("digest", "document")
        groups = (
            ledger.where("group_size IS NOT NULL")
            .groupBy("digest")
            .agg(*alias_columns(keeper="min(document)", size="max(group_size)"))
        )
        grouped = join_skewed(doc_rows, groups, ["digest"], "left")
        if not collisions.isEmpty():
            colliding = join_auto_broadcast(
                doc_rows, collisions, ["digest"], "left_semi"
            )
            non_colliding = join_auto_broadcast(
                grouped, collisions, ["digest"], "left_anti"
            )
            grouped = non_colliding.unionByName(self._grouped_by_content(colliding))
        canonical_doc = coalesce("keeper", "document")
        return grouped.select(
            "digest",
            "document",
            *alias_columns(keep_id=canonical_doc["id"], group_size="nvl(size, 1)"),
            (canonical_doc["locator"] == col("document.locator")).alias("kept"),
        )

    def _grouped_by_content(self, doc_rows: DataFrame) -> DataFrame:
        """Resolve hash collisions by grouping documents on their normalised text."""
        candidates = materialize(doc_rows.select("*", "document.locator"))
        texts = self._with_content(candidates).select("digest", "document", "content")
        groups = texts.groupBy("content").agg(
            *alias_columns(keeper="min(document)", size="count(*)")
        )
        return join_skewed(texts, groups, ["content"], "inner").drop("content")


def _create_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's configuration and the RocksDB state store."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | _ROCKSDB_CONF).items():
        if key.startswith(_STATE_STORE_PREFIX) or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _locator_join_key(locator: Column) -> Column:
    """Convert a locator to a fixed-width join key."""
    return struct(
        unhex(md5(locator["file"])).alias("file"), locator["row"].alias("row")
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` with ``ExactDeduplicator``, keeping one row per duplicate group.

    A plain Parquet scan is streamed in place. Any other DataFrame is written to Parquet first.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(spark, "exact-dedup")
    source = _get_parquet_source_path(docs)
    if source is None:
        docs.write.parquet(source := f"{scratch_dir}/documents")
    return (
        ExactDeduplicator(spark, source, scratch_dir, **options)
        .catch_up()
        .unique_rows()
    )


def _get_parquet_source_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a plain scan of one Parquet path, otherwise None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    roots = plan.relation().location().rootPaths()
    if roots.size() != 1 or plan.relation().options().size() > 1:
        return None
    path = roots.head().toString()
    schema_matches = (
        docs.sparkSession.read.parquet(files.to_glob_pattern(path)).schema
        == docs.schema
    )
    return path if schema_matches else None
