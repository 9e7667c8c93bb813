"""Storage layout of the zones and tables used by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from capstrata import schemas
from capstrata.settings import FAILED, PROCESSED
from capstrata.sources.dated import DatedTable, RunTable
from capstrata.sources.state_table import StateTable


class Warehouse:
    """All warehouse tables. Each defaults to a directory under ``root`` named after its attribute.

    Any location can be overridden, as in ``Warehouse(spark, root, failed="s3a://quarantine/market")``.
    Tables are created on first write.
    """

    def __init__(self, spark: SparkSession, root: str, **locations: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

        def resolve_path(name: str) -> str:
            return locations.pop(name, f"{self.root}/{name}")

        self.responses = DatedTable(spark, resolve_path("responses"), schemas.RESPONSE)
        self.raw = DatedTable(spark, resolve_path("raw"), schemas.LANDED_RECORD, "json")
        self.highcap = DatedTable(spark, resolve_path("highcap"), schemas.SNAPSHOT)
        self.lowcap = DatedTable(
            spark, resolve_path("lowcap"), schemas.UNLABELLED_SNAPSHOT
        )
        self.processed = DatedTable(spark, resolve_path("processed"), schemas.ZONE)
        self.failed = DatedTable(spark, resolve_path("failed"), schemas.ZONE)
        self.salvage_removals = DatedTable(
            spark, resolve_path("salvage_removals"), schemas.REMOVED_ROW
        )
        self.state = StateTable(spark, resolve_path("state"))

        self.summaries = RunTable(
            spark,
            resolve_path("summaries"),
            schemas.STORED_SUMMARY,
            follows=(self.processed,),
        )
        self.audit = RunTable(
            spark,
            resolve_path("audit"),
            schemas.AUDIT,
            follows=(self.processed, self.failed),
        )
        self.verdicts = RunTable(spark, resolve_path("verdicts"), schemas.VERDICT)
        self.quarantine_issues = RunTable(
            spark, resolve_path("quarantine_issues"), schemas.QUARANTINE_ISSUE
        )
        self.finished_runs = RunTable(
            spark, resolve_path("finished_runs"), schemas.FINISHED_RUN
        )
        self.imports = RunTable(spark, resolve_path("imports"), schemas.IMPORTED_RUN)
        self.import_refusals = RunTable(
            spark, resolve_path("import_refusals"), schemas.REJECTION
        )
        self.archive_imports = RunTable(
            spark, resolve_path("archive_imports"), schemas.IMPORTED_ARRAY
        )
        self.archive_refusals = RunTable(
            spark, resolve_path("archive_refusals"), schemas.REJECTION
        )
        self.fetch_refusals = RunTable(
            spark, resolve_path("fetch_refusals"), schemas.REJECTION
        )
        self.fetch_cutoffs = RunTable(
            spark, resolve_path("fetch_cutoffs"), schemas.CUTOFF
        )
        self.highcap_refusals = RunTable(
            spark, resolve_path("highcap_refusals"), schemas.REJECTION
        )
        self.lowcap_refusals = RunTable(
            spark, resolve_path("lowcap_refusals"), schemas.REJECTION
        )
        self.load_refusals = RunTable(
            spark, resolve_path("load_refusals"), schemas.REJECTION
        )

        if locations:
            raise ValueError(
                f"unknown warehouse locations: {', '.join(sorted(locations))}"
            )

    def both_zones(self) -> DataFrame:
        """Return the union of the processed and failed zones, with a leading ``zone`` column."""
        processed_df = self.processed.read().select(lit(PROCESSED).alias("zone"), "*")
        return processed_df.unionByName(
            self.failed.read().select(lit(FAILED).alias("zone"), "*")
        )
