"""Access to a dataset directory, which stores the typed tables and line archives under fixed names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kithlens.sources.layouts import ACCESS_LOG, FRIENDSHIP_TIMES, FRIENDSHIPS, PROFILES

TYPED_TABLES = ("profiles", "friendships", "friendship_times", "access_log")
TABLE_NAMES = (*TYPED_TABLES, "profile_lines", "friendship_lines", "access_lines")


@dataclass(frozen=True)
class Dataset:
    """The tables in ``folder``, each stored as a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    @property
    def profiles(self) -> DataFrame:
        """The typed profiles table."""
        return self.spark.read.schema(PROFILES.schema).parquet(self.path("profiles"))

    @property
    def friendships(self) -> DataFrame:
        """The typed friendships table."""
        return self.spark.read.schema(FRIENDSHIPS.schema).parquet(
            self.path("friendships")
        )

    @property
    def friendship_times(self) -> DataFrame:
        """The time at which each friendship was declared."""
        return self.spark.read.schema(FRIENDSHIP_TIMES.schema).parquet(
            self.path("friendship_times")
        )

    @property
    def access_log(self) -> DataFrame:
        """The typed access log table."""
        return self.spark.read.schema(ACCESS_LOG.schema).parquet(
            self.path("access_log")
        )

    @property
    def profile_files(self) -> str:
        """The path of the archived profile lines."""
        return self.path("profile_lines")

    @property
    def friendship_files(self) -> str:
        """The path of the archived friendship lines."""
        return self.path("friendship_lines")

    @property
    def access_files(self) -> str:
        """The path of the archived access lines."""
        return self.path("access_lines")
