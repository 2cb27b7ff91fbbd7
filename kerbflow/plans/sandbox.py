"""A temporary lakehouse for ad hoc queries over a folder of extracts."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.lakehouse import Lakehouse, Table
from kerbflow.session import get_shared_folder
from kerbflow.settings import Namespaces, Settings
from kerbflow.sources.extracts import Extracts


class Sandbox(Lakehouse):
    """A lakehouse that computes tables on read unless they have been materialised.

    Each query becomes a single Spark plan over the extracts, which reads only the required columns
    and executes only the required joins. Materialised tables are written to a new folder under
    ``spark.checkpoint.dir`` and registered in uniquely named databases.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> None:
        sandbox_name = f"sandbox_{uuid4().hex[:12]}"
        root = f"{get_shared_folder(spark)}/{sandbox_name}"
        super().__init__(spark, root, settings, Namespaces.prefixed(sandbox_name))
        self.inputs = Extracts(spark, folder)

    def read(self, table: Table, names: bool = True) -> DataFrame:
        """Read a table from storage if materialised, otherwise compute it from its definition."""
        if self._has_stored(table):
            return super().read(table)
        df = table.unnamed(self) if table.unnamed and not names else table.build(self)
        return table.add_up(df) if table.add_up else df

    def sql_name(self, table: Table) -> str:
        """Return a table's qualified SQL name, materialising the table first if needed."""
        if not self._has_stored(table):
            self.rebuild(table)
        return super().sql_name(table)

    def _has_stored(self, table: Table) -> bool:
        return table.name in self._storage and self.storage(table).exists()
