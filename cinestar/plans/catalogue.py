"""The catalogue: raw sources, silver and gold tables of one source folder.

Layers are built on first use and kept for the life of the object.  Silver
tables are lazy DataFrames (cleansing fuses into the source scan); gold
tables are staged once when their surrogate keys are assigned, so later
queries read them from the shared folder instead of recomputing them.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.context import RunContext, new_scratch_dir
from cinestar.functions.common import one_decimal
from cinestar.plans import gold as G
from cinestar.plans import silver as S
from cinestar.plans.model import GOLD_TABLES, SOURCES
from cinestar.sources import codes
from cinestar.sources.raw import read_csv, read_source, write_csv
from cinestar.sources.storage import fingerprint

# Addresses of the pages that carry the two code lists.
LANGUAGE_PAGE_URL = "https://codes.example.invalid/languages"
REGION_PAGE_URL = "https://codes.example.invalid/regions"
CODE_PAGES_TABLE = "code_pages"


class Catalogue:
    """Lazily built layers of the film and television warehouse."""

    def __init__(self, spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                 fmt: str = "parquet", language_url: str = LANGUAGE_PAGE_URL,
                 region_url: str = REGION_PAGE_URL):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.ctx = ctx or RunContext.now(spark)
        self.fmt = fmt
        self.language_url = language_url
        self.region_url = region_url
        self._memo: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self._locks: dict[str, threading.Lock] = {}
        self._stage_root: str | None = None

    @classmethod
    def published(cls, spark: SparkSession, source_dir: str, gold_dir: str,
                  ctx: RunContext | None = None) -> "Catalogue":
        """A catalogue whose gold tables are the stored ``<gold_dir>/gold_<name>`` tables of a finished load."""
        cat = cls(spark, source_dir, ctx)
        for t in GOLD_TABLES:
            cat.set_gold(t.name, spark.read.parquet(f"{gold_dir.rstrip('/')}/{t.stored_name}"))
        return cat

    def _get(self, name: str, build):
        """Build ``name`` once; different names may build at the same time from several threads."""
        with self._lock:
            if name in self._memo:
                return self._memo[name]
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            with self._lock:
                if name in self._memo:
                    return self._memo[name]
            value = build()
            with self._lock:
                self._memo[name] = value
            return value

    def set_raw(self, source: str, rows: DataFrame) -> None:
        """Use ``rows`` in place of a raw source; exact ``\\N`` must be NULL already."""
        with self._lock:
            self._memo[f"raw:{source}"] = rows

    def set_keyed(self, titles: DataFrame, names: DataFrame) -> None:
        """Use titles and people that already have their ``TitleKey`` and ``NameKey`` instead of numbering them anew."""
        with self._lock:
            self._memo |= {"keyed:titles": titles, "keyed:names": names}

    def set_silver(self, source: str, accepted: DataFrame) -> None:
        """Use a stored silver table instead of cleaning the raw source again."""
        with self._lock:
            self._memo[f"silver:{source}"] = accepted

    def set_gold(self, name: str, table: DataFrame) -> None:
        """Use a stored gold table for later tables and queries."""
        with self._lock:
            self._memo[f"gold:{name}"] = table

    # ----------------------------------------------------------- raw / bronze
    def raw(self, source: str) -> DataFrame:
        """A raw source as stored, every column text, exact ``\\N`` as NULL.

        A compressed text file cannot be split and is spread out after
        reading, so cleansing does not run in one task; other sources are
        split by the scan itself and not moved.
        """
        def read():
            df = read_source(self.spark, self.source_dir, source, SOURCES.get(source), self.fmt)
            files = df.inputFiles() if self.fmt == "tsv" else []
            whole = bool(files) and all(f.endswith(".gz") for f in files)
            parallelism = self.spark.sparkContext.defaultParallelism
            return df.repartition(parallelism) if whole and len(files) < parallelism else df
        return self._get(f"raw:{source}", read)

    def bronze(self, source: str) -> DataFrame:
        """The raw source with bronze audit columns (not stored)."""
        return S.with_bronze_audit(self.raw(source), source, self.ctx)

    def table(self, name: str) -> DataFrame:
        """Any other input table of the source folder, as stored (Parquet)."""
        return self._get(f"table:{name}", lambda: self.spark.read.parquet(
            f"{self.source_dir}/{name}.parquet"))

    # ----------------------------------------------------------------- silver
    def _silver_pair(self, source: str) -> tuple[DataFrame, DataFrame]:
        return self._get(f"silverpair:{source}",
                         lambda: S.clean(source, self.bronze(source), self.ctx))

    def silver(self, source: str) -> DataFrame:
        """The accepted silver rows, cleaned once and staged in the shared folder."""
        return self._get(f"silver:{source}", lambda: self.stage(self._silver_pair(source)[0],
                                                                 f"silver_{source}"))

    def warehouse_dir(self) -> str:
        """Folder where this catalogue's jobs store the tables they publish."""
        with self._lock:
            if self._stage_root is None:
                self._stage_root = new_scratch_dir(self.spark, "catalogue")
        return f"{self._stage_root}/warehouse"

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` below this catalogue's staging folder and read it back.

        Each call has a folder of its own, so results that still read an earlier one stay valid.
        """
        with self._lock:
            if self._stage_root is None:
                self._stage_root = new_scratch_dir(self.spark, "catalogue")
        path = f"{self._stage_root}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def rejects(self, source: str) -> DataFrame:
        return self._silver_pair(source)[1]

    def reject_log(self) -> DataFrame:
        """All rejects of one silver run, in source order."""
        out = None
        for source in S.SILVER_SOURCES:
            r = self.rejects(source)
            out = r if out is None else out.unionByName(r)
        return out

    # ------------------------------------------------------------- code lists
    def language_codes(self) -> DataFrame:
        return self._get("codes:language", lambda: codes.language_codes(
            self.table(CODE_PAGES_TABLE), self.language_url))

    def region_codes(self) -> DataFrame:
        return self._get("codes:region", lambda: codes.region_codes(
            self.table(CODE_PAGES_TABLE), self.region_url))

    def land_code_lists(self, folder: str) -> DataFrame:
        """Deliver both code lists as CSV below ``folder``, land those files as reference tables and report their rows.

        From then on the region and language dimensions are built from the landed tables.
        """
        parts = []
        for what, table, codes_of in (("language", "ref_language_codes", self.language_codes),
                                      ("region", "ref_region_codes", self.region_codes)):
            extracted = codes_of()
            file, stored = f"{folder}/{what}_codes.csv", f"{folder}/{table}"
            write_csv(extracted, file)
            read_csv(self.spark, file, extracted.columns, multi_line=True).write.mode("overwrite").parquet(stored)
            landed = self.spark.read.parquet(stored)
            with self._lock:
                self._memo[f"codes:{what}"] = landed
            historical = F.col("IsHistorical") if "IsHistorical" in landed.columns else F.lit(None).cast("string")
            parts.append(landed.select(F.lit(table).alias("table_name"), F.col(landed.columns[0]).alias("code"),
                                       F.col(landed.columns[1]).alias("description"), historical.alias("is_historical")))
        return parts[0].unionByName(parts[1])

    # ------------------------------------------------------------------- gold
    def _titles_keyed(self) -> DataFrame:
        return self._get("keyed:titles", lambda: G.title_survivors_keyed(self.silver("title_basics")))

    def _names_keyed(self) -> DataFrame:
        return self._get("keyed:names", lambda: G.name_survivors_keyed(self.silver("name_basics")))

    def gold(self, name: str) -> DataFrame:
        """One of the 14 gold tables, e.g. ``dim_title`` (layer prefix optional)."""
        name = name.removeprefix("gold_")
        return self._get(f"gold:{name}", lambda: self._build_gold(name))

    def _build_gold(self, name: str) -> DataFrame:
        ctx, g = self.ctx, self.gold
        builders = {
            "dim_genre": lambda: G.dim_genre(self.silver("title_basics"), ctx),
            "dim_profession": lambda: G.dim_profession(self.silver("name_basics"), ctx),
            "dim_crew": lambda: G.dim_crew(self.spark, ctx),
            "dim_region": lambda: G.dim_region(self.region_codes(), ctx),
            "dim_language": lambda: G.dim_language(self.language_codes(), ctx),
            "dim_name": lambda: G.dim_name(self._names_keyed(), ctx),
            "dim_title": lambda: G.dim_title(self._titles_keyed(), ctx),
            "bridge_title_genre": lambda: G.bridge_title_genre(
                self._titles_keyed(), g("dim_genre"), ctx),
            "bridge_profession": lambda: G.bridge_profession(
                self._names_keyed(), g("dim_profession"), ctx),
            "bridge_title_crew": lambda: G.bridge_title_crew(
                self.silver("title_crew"), g("dim_title"), g("dim_name"), ctx),
            "bridge_akas": lambda: G.bridge_akas(
                self.silver("title_akas"), g("dim_title"), g("dim_region"), g("dim_language"), ctx),
            "dim_principals": lambda: G.dim_principals(
                self.silver("title_principals"), g("dim_title"), g("dim_name"), ctx),
            "fact_title_ratings": lambda: G.fact_title_ratings(
                self.silver("title_ratings"), g("dim_title"), ctx),
            "fact_episodes": lambda: G.fact_episodes(self.silver("title_episode"), g("dim_title"), ctx),
        }
        if name not in builders:
            raise KeyError(f"unknown gold table {name!r}")
        return builders[name]()

    def all_gold(self) -> dict[str, DataFrame]:
        return {t.name: self.gold(t.name) for t in GOLD_TABLES}

    def build_gold(self, names: list[str] | None = None, workers: int = 6) -> dict[str, DataFrame]:
        """Build gold tables concurrently; each starts as soon as the tables it reads exist.

        Every table is still distributed jobs; running independent tables side
        by side keeps the cluster busy while small jobs schedule.  A table
        waits on the per-table lock of any input another thread is building.
        """
        names = names or [t.name for t in GOLD_TABLES]
        with ThreadPoolExecutor(max_workers=workers) as pool:
            list(pool.map(self.silver, SOURCES))
            list(pool.map(self.gold, names))
        return {n: self.gold(n) for n in names}


_OPEN: dict[tuple, Catalogue] = {}
_OPEN_LOCK = threading.Lock()


def open_catalogue(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Catalogue:
    """The session's catalogue for ``source_dir``, built once and shared by its queries.

    A source that was delivered anew since (other files, sizes or times) gets a new catalogue.
    """
    key = (spark.sparkContext.applicationId, id(spark), source_dir.rstrip("/"), fmt, fingerprint(spark, source_dir))
    with _OPEN_LOCK:
        if key not in _OPEN:
            _OPEN[key] = Catalogue(spark, source_dir, fmt=fmt)
        return _OPEN[key]


def title_rating(fact_ratings: DataFrame) -> DataFrame:
    """One rating per title: the one-decimal rating of its row with the most votes.

    Ties on votes go to the higher rating; NULL ratings are ignored.  Rows
    are reduced per title with a partially aggregated ``max(struct)``.
    """
    rated = fact_ratings.filter(F.col("AverageRating").isNotNull()).select(
        "TitleKey", F.struct(F.col("NumVotes"), one_decimal("AverageRating").alias("rating")).alias("s"))
    return rated.groupBy("TitleKey").agg(F.max("s").alias("s")).select(
        "TitleKey", F.col("s.rating").alias("rating"), F.col("s.NumVotes").alias("NumVotes"))
