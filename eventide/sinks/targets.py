"""Tables stored as Parquet folders, with the write disciplines a keyed target needs.

A target folder holds published parts under ``data/``. Each write is staged in
its own folder and published by one rename, which is atomic on HDFS and local
file systems, so a part is either fully visible or absent. The part's name
records what it contains (a batch id), so the set of parts is also the ledger
of what has been committed: a replayed batch finds its part and writes nothing.
Small parts can be merged. A merged part carries a note of the parts it replaces and of the
batches they held, so one rename swaps them for every reader and replays are still skipped.
Keyed targets publish new versions of their hash buckets the same way and readers take
the newest.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.retry import with_retries

NOTE = "_merged.json"


def _series(part: str) -> tuple[str, int]:
    """A part's name without its number, and the number; a part without one is a series of its own."""
    name, _, number = part.rpartition("-")
    return (name, int(number)) if number.isdecimal() else (part, 0)


class TableTarget:
    """A Parquet table under ``path``, written only through this class."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(conf)
        self._read_text = jvm.org.apache.commons.io.IOUtils.toString
        self._notes: dict[str, dict] = {}
        self._made: set[str] = set()  # parts that this object published
        self._replaced: list[str] = []  # of these, the ones that its last merge replaced

    # -- file system helpers
    def _exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._Path(p)))

    def _list(self, p: str) -> list[str]:
        if not self._exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(p)) if s.isDirectory())

    def _publish(self, staged: str, final: str) -> bool:
        """Make the staged folder the final one; false if there is one already, which stays as it is."""
        if self._exists(final):
            return False
        self._fs.mkdirs(self._Path(final).getParent())
        if not self._fs.rename(self._Path(staged), self._Path(final)):
            return False
        # Where another writer came first in between, its folder has taken this one in.
        inside = self._Path(f"{final}/{staged.rsplit('/', 1)[1]}")
        if not self._fs.exists(inside):
            return True
        self._fs.delete(inside, True)
        return False

    def _stage(self, df: DataFrame) -> str:
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        df.write.mode("error").parquet(staged)
        return staged

    # -- reading
    def parts(self) -> list[str]:
        """Parts that make up the table, without those that were merged into others."""
        names = self._list(f"{self.path}/data")
        replaced = {p for note in self._merges(names) for p in note["parts"]}
        return [n for n in names if n not in replaced]

    def read(self) -> DataFrame:
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{p}" for p in parts])

    # -- write disciplines
    def append(self, df: DataFrame, retries: int = 3) -> None:
        """At-least-once append: every row of ``df`` is added; a retried or repeated
        write adds the rows again. Files get the size that Spark gives them; writers
        that send rows in batches, such as the JDBC one, have a batch size of their own."""

        def write() -> None:
            staged = self._stage(df.select(*self.columns()))
            final = f"{self.path}/data/append-{uuid.uuid4().hex}"
            if not self._publish(staged, final):
                raise RuntimeError(f"could not publish {final}")
            self._made.add(final.rsplit("/", 1)[1])

        with_retries(write, retries)

    def publish_once(self, df: DataFrame, batch_id: str) -> bool:
        """Exactly-once publish of one batch: skipped when ``batch_id`` is already
        committed; otherwise staged and published by a single rename. Returns
        whether rows were published."""
        final = f"{self.path}/data/batch-{batch_id}"
        if self.is_committed(batch_id):
            return False
        staged = self._stage(df.select(*self.columns()))
        if not self._publish(staged, final):
            if self._exists(final):
                return False
            raise RuntimeError(f"could not publish {final}")
        self._made.add(f"batch-{batch_id}")
        return True

    def new_rows(
        self,
        df: DataFrame,
        key_cols: list[str],
        range_col: str | None = None,
        group_cols: list[str] | None = None,
    ) -> DataFrame:
        """Rows of ``df`` whose key the table does not hold yet; rows of ``df``
        sharing ``key_cols`` are copies and one is kept.

        With ``range_col`` (and ``group_cols``), existing keys are read only inside
        the batch's [min, max] of ``range_col`` per group, so the check reads what
        can overlap the batch rather than the whole table.
        """
        batch = df.dropDuplicates(key_cols)
        existing = self.read().select(*key_cols)
        if range_col is not None:
            groups = group_cols or []
            bounds = batch.groupBy(*groups).agg(F.min(range_col).alias("lo"), F.max(range_col).alias("hi"))
            low, high = bounds.agg(F.min("lo"), F.max("hi")).first()
            if low is None:
                return batch
            # The overall bounds reach the Parquet scan; those of each group are joined.
            existing = existing.where(F.col(range_col).between(low, high))
            if groups:
                existing = existing.join(bounds, groups).where(F.col(range_col).between(F.col("lo"), F.col("hi"))).select(*key_cols)
        return batch.join(existing, on=key_cols, how="left_anti")

    def publish_new_once(
        self,
        df: DataFrame,
        key_cols: list[str],
        batch_id: str,
        range_col: str | None = None,
        group_cols: list[str] | None = None,
    ) -> bool:
        """Exactly-once publish of the rows whose key the table does not hold yet."""
        if self.is_committed(batch_id):
            return False
        return self.publish_once(self.new_rows(df, key_cols, range_col, group_cols), batch_id)

    def is_committed(self, batch_id: str) -> bool:
        """Whether the batch was published, merged since or not."""
        if self._exists(f"{self.path}/data/batch-{batch_id}"):
            return True
        series, number = _series(f"batch-{batch_id}")
        return any(note["batches"].get(series, -1) >= number for note in self._merges(self._list(f"{self.path}/data")))

    # -- merging
    def _merges(self, names: list[str]) -> list[dict]:
        """The notes of the merged parts among ``names``."""
        merged = [n for n in names if n.startswith("merged-")]
        for name in merged:
            if name not in self._notes:
                note = self._fs.open(self._Path(f"{self.path}/data/{name}/{NOTE}"))
                try:
                    self._notes[name] = json.loads(self._read_text(note, "UTF-8"))
                finally:
                    note.close()
        return [self._notes[n] for n in merged]

    def merge_parts(self, file_mb: int = 128, keep: Column | None = None) -> bool:
        """Merge the parts smaller than ``file_mb`` into one of files of about that size.

        Readers see the old parts or the new one, never both, while others go on publishing. Of
        two merges at once only the first counts, and one that breaks off leaves the table as it
        was. Batches of a series (``name-0``, ``name-1``, ...) must be published in order.

        Rows for which ``keep`` doesn't hold may be dropped: those of small parts are, and
        once they are most of the table, all are. Replaced parts that this object wrote are
        deleted by its next merge, when readers are done with them; those of other
        jobs are no longer read, and stay.
        """
        names, live = self._list(f"{self.path}/data"), self.parts()
        size = {p: self._fs.getContentSummary(self._Path(f"{self.path}/data/{p}")).getLength() for p in live}
        limit = file_mb * 2**20
        chosen = [p for p in live if size[p] < limit]
        if keep is not None and len(chosen) < len(live):
            rows, kept = self.read().agg(F.count(F.lit(1)), F.count_if(keep)).first()
            chosen = live if 2 * kept < rows else chosen
        if len(chosen) < 2 and (keep is None or chosen != live or not chosen):
            return False
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{p}" for p in chosen])
        files = max(1, round(sum(size[p] for p in chosen) / limit))
        staged = self._stage((rows if keep is None else rows.where(keep)).repartition(files))
        batches: dict[str, int] = {}
        before = self._merges(names)
        for series, number in [*map(_series, chosen), *(b for note in before for b in note["batches"].items())]:
            batches[series] = max(number, batches.get(series, -1))
        gone = {*chosen, *(p for note in before for p in note["parts"] if p in names)}
        out = self._fs.create(self._Path(f"{staged}/{NOTE}"))
        out.write(json.dumps({"parts": sorted(gone), "batches": batches}).encode())
        out.close()
        number = max([int(n.split("-")[1]) for n in names if n.startswith("merged-")], default=-1) + 1
        merged = f"merged-{number:012d}"
        if not self._publish(staged, f"{self.path}/data/{merged}"):
            return False
        for part in self._replaced:
            self._fs.delete(self._Path(f"{self.path}/data/{part}"), True)
        self._replaced = [p for p in chosen if p in self._made]
        self._made = self._made - set(chosen) | {merged}
        return True

    def columns(self) -> list[str]:
        return [f.strip().split()[0] for f in self.schema.split(",")]


class KeyedTarget(TableTarget):
    """A table with one row per key, the one that comes last in ``order``.

    Keys lie in hash buckets, each with versions of its own. A merge writes new versions of the
    buckets it touches and leaves the others alone; readers take the newest of each. Merging the
    same rows again changes nothing, so a merge that failed halfway can be repeated.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], order: list[str], buckets: int = 64):
        """``buckets`` counts for a new table; one that exists keeps its number."""
        super().__init__(spark, path, schema)
        self.keys, self.order = keys, order
        made = self._list(f"{self.path}/data")
        self.buckets = int(made[0].split("-")[1]) if made else buckets
        self._first_own: dict[str, str] = {}  # by bucket, the first version that this object wrote

    def _folder(self) -> str:
        return f"{self.path}/data/of-{self.buckets}"

    def _newest(self) -> dict[str, str]:
        """Newest version of every bucket in use."""
        return {b: self._list(f"{self._folder()}/{b}")[-1] for b in self._list(self._folder())}

    def _read(self, versions: dict[str, str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self._folder()}/{b}/{v}" for b, v in versions.items()])

    def read(self) -> DataFrame:
        return self._read(self._newest())

    def merge(self, rows: DataFrame, retries: int = 5) -> None:
        """Put ``rows`` in the table; a row replaces another of its key only if it comes later in order."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        last = F.struct(*self.order)
        others = [c for c in self.columns() if c not in self.keys]
        rows = rows.select(*self.columns())

        def write() -> None:
            touched = {f"b{r[0]:05d}" for r in rows.select(bucket).distinct().collect()}
            newest = self._newest()
            now = self._read({b: v for b, v in newest.items() if b in touched}).unionByName(rows)
            merged = now.groupBy(*self.keys).agg(F.max_by(F.struct(*others), last).alias("r")).select(*self.keys, "r.*")
            staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
            placed = merged.withColumn("bucket", F.format_string("b%05d", bucket))
            placed.repartition("bucket").write.partitionBy("bucket").parquet(staged)
            for b in sorted(touched):
                version = int(newest[b][1:]) + 1 if b in newest else 0
                if not self._publish(f"{staged}/bucket={b}", f"{self._folder()}/{b}/v{version:012d}"):
                    raise RuntimeError(f"another writer has changed bucket {b}")
                self._drop_old(b, f"v{version:012d}")

        with_retries(write, retries)

    def _drop_old(self, bucket: str, version: str) -> None:
        """Delete the version before the last one if this object wrote it; readers may still use the last."""
        before = self._first_own.get(bucket)
        if before is not None:
            previous = f"v{int(version[1:]) - 2:012d}"
            if previous >= before:
                self._fs.delete(self._Path(f"{self._folder()}/{bucket}/{previous}"), True)
        self._first_own.setdefault(bucket, version)
