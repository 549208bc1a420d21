"""Refresh and validate the bronze, silver and gold layers from landing files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by

from payweave.concurrency import run_concurrently
from payweave.feeds import ACCOUNTS, FEEDS, FRAUD, PAYMENTS, RISK, UNIFIED_SCHEMA
from payweave.operators.differences import LookupVersion, affected_payments
from payweave.operators.enrich import (
    attach_context,
    build_party_context,
    select_unified_columns,
)
from payweave.operators.joins import union_all
from payweave.operators.lookups import (
    FLAG_SCHEMA,
    LABEL_SCHEMA,
    highest_risk,
    latest_labels,
)
from payweave.plans.landing.bronze import BronzeTable
from payweave.sources.landing import (
    REJECTED_SCHEMA,
    select_accepted_lines,
    accepted_schema,
    filter_lines_by_files,
    parse_lines,
    select_rejected_lines,
)
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize, materialize_observed, new_scratch_path
from payweave.storage.tables import AppendTable, UpsertTable, VersionedTable

_LOOKUP_SCHEMAS = {
    "accounts": f"{ACCOUNTS.schema}, line_id bigint",
    "risk": FLAG_SCHEMA,
    "labels": LABEL_SCHEMA,
}
_LOOKUP_KEYS = {"accounts": "account_id", "risk": "account_id", "labels": "payment_id"}
_GOLD_SCHEMA = f"line_id bigint, {UNIFIED_SCHEMA}"


class LayerCheckError(RuntimeError):
    """A layer failed validation, so the gold table was not published."""


class MedallionPipeline:
    """Bronze (raw lines), silver (typed feeds and deduplicated lookups) and gold (unified table).

    Each bronze version is processed separately and committed to silver and gold under the same
    version number. A refresh therefore parses only new lines and writes only new or changed gold
    rows. It is a no-op without new data, and resumes where it stopped after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.bronze = BronzeTable(spark, f"{path}/bronze")
        self.payments = AppendTable(
            spark, f"{path}/silver/payments", accepted_schema(PAYMENTS)
        )
        self.rejected = UpsertTable(
            spark, f"{path}/silver/rejected", REJECTED_SCHEMA, ["line_id"]
        )
        self.lookups = {
            name: VersionedTable(spark, f"{path}/silver/{name}", schema)
            for name, schema in _LOOKUP_SCHEMAS.items()
        }
        self.gold = UpsertTable(spark, f"{path}/gold", _GOLD_SCHEMA, ["line_id"])

    def refresh(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Process new landing data through all layers and return the gold table."""
        latest_version = self.bronze.land(files, lines)
        for version in range(max(self.gold.last_number(), 0) + 1, latest_version + 1):
            self._build_silver(version)
            self._build_gold(version)
        return self.gold.read(latest_version)

    def _build_silver(self, version: int) -> None:
        files = self.bronze.files(version)
        # Reprocess lines that arrived before their file record once it is available.
        retry_lines = filter_lines_by_files(
            self.rejected.read(version - 1).filter("feed IS NULL"), files
        )
        lines = union_all(
            df.select("line_id", "file_id", "line_text")
            for df in (self.bronze.lines_added(version), retry_lines)
        )
        is_known_feed = col("feed").isin([feed.name for feed in FEEDS])
        parsed, line_counts = materialize_observed(
            parse_lines(files, lines),
            count_if(isnull("reason") & is_known_feed).alias("accepted"),
            count("reason").alias("rejected"),
        )
        check_line_counts(lines, **line_counts)

        def union_with_previous(name: str, df: DataFrame) -> DataFrame:
            return union_all([self.lookups[name].read(version - 1), df])

        accounts = union_with_previous(
            "accounts", select_accepted_lines(parsed, ACCOUNTS)
        ).groupBy("account_id")
        updated_lookups = {
            "accounts": accounts.agg(
                max_by("opening_date", "line_id").alias("opening_date"),
                F.max("line_id").alias("line_id"),
            ),
            "risk": highest_risk(
                union_with_previous(
                    "risk", highest_risk(select_accepted_lines(parsed, RISK))
                )
            ),
            "labels": latest_labels(
                union_with_previous("labels", select_accepted_lines(parsed, FRAUD))
            ),
        }
        run_concurrently(
            self.spark,
            partial(
                self.payments.append, select_accepted_lines(parsed, PAYMENTS), version
            ),
            partial(
                self.rejected.upsert,
                select_rejected_lines(parsed),
                version,
                remove=retry_lines,
            ),
            *(
                partial(self.lookups[name].publish, df, version)
                for name, df in updated_lookups.items()
            ),
        )

    def _build_gold(self, version: int) -> None:
        context, payments = self._context(version), self.payments.read_commit(version)
        if version > 1:
            previous_payments = self.payments.read(before=version)
            previous_context = self._context(version - 1)
            restated = materialize(
                affected_payments(previous_payments, previous_context, context)
            )
            payments = payments.unionByName(restated)

        def validate_gold(gold: DataFrame) -> None:
            lookups = {
                name: table.read(version) for name, table in self.lookups.items()
            }
            gold_count, silver_count, _ = run_concurrently(
                self.spark,
                gold.count,
                payments.count,
                partial(check_unique_keys, lookups),
            )
            if gold_count != silver_count:
                raise LayerCheckError(
                    f"{silver_count} silver payments gave {gold_count} gold rows"
                )

        enriched = select_unified_columns(attach_context(payments, *context), "line_id")
        self.gold.upsert(enriched, version, check=validate_gold)

    def _context(self, version: int) -> LookupVersion:
        accounts, risk, labels = (
            table.read(version) for table in self.lookups.values()
        )
        return LookupVersion(
            build_party_context(accounts.drop("line_id"), risk), labels
        )


def check_line_counts(bronze_lines: DataFrame, accepted: int, rejected: int) -> None:
    """Raise unless the accepted, rejected and blank counts add up to the bronze line count."""
    bronze_count, blank_count = bronze_lines.selectExpr(
        "count(*)", "count_if(line_text IS NULL OR line_text = '')"
    ).first()
    if bronze_count != accepted + rejected + blank_count:
        raise LayerCheckError(
            f"{bronze_count} bronze lines, but {accepted} accepted, {rejected} rejected and {blank_count} blank"
        )


def check_unique_keys(lookups: dict[str, DataFrame]) -> None:
    """Raise if a silver lookup has a duplicate join key, which would fan out payment rows."""
    keys = union_all(
        df.select(lit(name).alias("lookup"), col(_LOOKUP_KEYS[name]).alias("key"))
        for name, df in lookups.items()
    )
    duplicate = keys.groupBy("lookup", "key").count().filter("count > 1").first()
    if duplicate:
        raise LayerCheckError(
            f"silver {duplicate.lookup} repeats the key {duplicate.key!r}"
        )


def layered_refresh(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the unified table from all landing files via validated bronze and silver layers."""
    tables = RawTables(spark, tables_dir)
    pipeline = MedallionPipeline(spark, store_dir or new_scratch_path(spark, "layers"))
    return pipeline.refresh(tables.landing_files, tables.landing_lines)
