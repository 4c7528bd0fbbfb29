"""A directory of tables with their associated models and streaming checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import configure
from shelfwise.sources import schemas, scratch
from shelfwise.sources.files import FileSystem
from shelfwise.sources.schemas import TableSpec
from shelfwise.sources.tables import Table


class Warehouse:
    """A set of tables, each stored at ``<root>/<name>.parquet`` as a single file or a directory.

    Every job starts by opening a warehouse, so this also configures the Spark session.
    """

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("a warehouse needs the path of its folder")
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}.parquet", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def save_view(self, name: str, sql: str) -> None:
        """Save a view definition in the warehouse, replacing any view with the same name."""
        FileSystem(self.spark, self.root).add_entry(f"{self.root}/views/{name}", sql)

    def view(self, name: str) -> DataFrame:
        """Register a saved view as a temporary view and return it as a DataFrame."""
        sql = FileSystem(self.spark, self.root).last_entry(f"{self.root}/views/{name}")
        if sql is None:
            raise FileNotFoundError(f"view {name} does not exist in {self.root}")
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")
        return self.spark.table(f"`{name}`")

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.root}/streams/{stream_name}"

    def events(self) -> DataFrame:
        return self.read(schemas.FACT_EVENTS)

    def products(self) -> DataFrame:
        return self.read(schemas.DIM_PRODUCTS)

    def users(self) -> DataFrame:
        return self.read(schemas.DIM_USERS)

    def orders(self) -> DataFrame:
        return self.read(schemas.FACT_ORDERS)

    def order_items(self) -> DataFrame:
        return self.read(schemas.FACT_ORDER_ITEMS)

    def messages(self) -> DataFrame:
        return self.read(schemas.RAW_MESSAGES)

    def requests(self) -> DataFrame:
        return self.read(schemas.RECOMMENDATION_REQUESTS)
