"""Imputation values for accident records, fitted in a single pass.

The rules apply in order: coordinates use the department mean and then the global mean, the zone uses
the department mode and then the global mode, and the department is imputed last. Each global statistic
describes the column *after* department-level imputation. Chaining the ``impute`` operators gives the
same result in five scans; this module derives everything from one small aggregate by department and zone.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, try_divide, when

from roadlake.operators.impute import UNKNOWN, impute_constants
from roadlake.operators.joins import Lookup
from roadlake.operators.ranking import most_frequent
from roadlake.sources import files
from roadlake.sources.editions import OutputKind, current_edition_path, new_edition
from roadlake.workspace import materialize

# Default values for a missing address or commune.
CONSTANT_FILLS = {"adr": "adresse_inconnue", "com": "00000"}

COORDINATES = ("lat", "lon")
_FITTED_COLUMNS = (*COORDINATES, "gps")
_COUNTED_COLUMNS = (*_FITTED_COLUMNS, *CONSTANT_FILLS)


def _count_and_sum_aggs() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        *[count(name).alias(f"n_{name}") for name in _COUNTED_COLUMNS],
        *[F.sum(name).alias(f"sum_{name}") for name in COORDINATES],
    ]


def zone_sums(df: DataFrame) -> DataFrame:
    """Compute counts and coordinate sums per department and zone. They are additive, so a stream can update them."""
    return df.groupBy("dep", "gps").agg(*_count_and_sum_aggs())


def zone_sums_and_categories(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute ``zone_sums``, plus ``n_rows`` per ``column_name`` and ``category`` for ``columns``, in one scan."""
    grouped = df.groupingSets(
        [["dep", "gps"], *([name] for name in columns)], "dep", "gps", *columns
    )
    totals = materialize(
        grouped.agg(*_count_and_sum_aggs(), (grouping("dep") == 0).alias("is_zone"))
    )
    categories = totals.where(~col("is_zone")).unpivot(
        ["n_rows"], list(columns), "column_name", "category"
    )
    return totals.where("is_zone").drop("is_zone", *columns), categories.where(
        col("category").isNotNull()
    )


def department_statistics(sums: DataFrame) -> DataFrame:
    """Compute each department's non-null counts, mean coordinates and most frequent zone from ``zone_sums``."""
    return sums.groupBy("dep").agg(
        F.sum("n_rows").alias("n_rows"),
        *[F.sum(f"n_{name}").alias(f"n_{name}") for name in _COUNTED_COLUMNS],
        *[
            try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"mean_{name}")
            for name in COORDINATES
        ],
        most_frequent("gps").alias("mode_gps"),
        F.max("n_rows").alias("mode_rows"),
    )


def has_observed_point() -> Column:
    """Check that both coordinates were present before imputation; requires records filled ``with_sources``."""
    return (col("lat_source") == "observed") & (col("lon_source") == "observed")


def _department_value(name: str) -> Column:
    # Rows with a null department form a group for mean imputation, but not for mode imputation.
    return (
        when(col("dep").isNotNull(), col("mode_gps"))
        if name == "gps"
        else col(f"mean_{name}")
    )


def _compute_global_fallbacks(sums: DataFrame, departments: DataFrame) -> dict:
    """Compute the row count and global fallbacks without applying department-level imputation to the rows."""
    n_rows = col("n_rows")

    def mean_after_imputation(name: str) -> Column:
        mean = col(f"mean_{name}")
        return F.sum(mean * n_rows) / F.sum(when(mean.isNotNull(), n_rows))

    observed_counts = sums.where(col("gps").isNotNull()).select("gps", "n_rows")
    imputed_counts = departments.select(_department_value("gps"), n_rows - col("n_gps"))
    zone_counts = (
        observed_counts.union(imputed_counts)
        .groupBy("gps")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    global_stats = departments.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[mean_after_imputation(name).alias(name) for name in COORDINATES],
        most_frequent("dep").alias("dep"),
    ).withColumn("gps", zone_counts.agg(most_frequent("gps")).scalar())
    return global_stats.first().asDict()


@dataclass(frozen=True)
class FillValues:
    """Fitted ``department_statistics`` and global fallbacks for ``lat``, ``lon``, ``gps`` and ``dep``."""

    departments: Lookup
    overall: dict

    @classmethod
    def learn(cls, df: DataFrame) -> "FillValues":
        """Fit on typed records that have not been imputed."""
        return cls.from_sums(materialize(zone_sums(df)))

    @classmethod
    def from_sums(cls, sums: DataFrame) -> "FillValues":
        """Fit on materialized ``zone_sums``."""
        departments = Lookup.of(department_statistics(sums))
        return cls(departments, _compute_global_fallbacks(sums, departments.table))

    def save(self, path: str) -> None:
        """Save the fill values for later jobs, replacing any previously saved at ``path``."""
        spark = self.departments.table.sparkSession
        with new_edition(spark, path, OutputKind.FILL_VALUES) as edition_path:
            self.departments.table.write.parquet(f"{edition_path}/departments")
            files.create_json(spark, f"{edition_path}/overall.json", self.overall)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FillValues":
        """Load the fill values most recently saved at ``path``."""
        edition_path = current_edition_path(spark, path)
        departments = Lookup.of(spark.read.parquet(f"{edition_path}/departments"))
        return cls(departments, files.read_json(spark, f"{edition_path}/overall.json"))

    @property
    def n_rows(self) -> int:
        """Number of records the values were fitted on."""
        return self.overall["n_rows"]

    def _fallback(self, name: str) -> float | str | None:
        return (
            UNKNOWN
            if self.overall[name] is None and name not in COORDINATES
            else self.overall[name]
        )

    def _fill(self, name: str) -> Column:
        return coalesce(_department_value(name), lit(self._fallback(name)))

    def _source(self, name: str) -> Column:
        fallback_source = "none" if name in COORDINATES else "default"
        return (
            when(col(name).isNotNull(), "observed")
            .when(_department_value(name).isNotNull(), "department")
            .otherwise(fallback_source if self.overall[name] is None else "overall")
        )

    def apply(
        self,
        df: DataFrame,
        with_sources: bool = False,
        constants: Mapping[str, str] = CONSTANT_FILLS,
    ) -> DataFrame:
        """Impute missing values in a batch or stream of typed records, leaving non-null values unchanged.

        ``with_sources`` adds ``lat_source``, ``lon_source`` and ``gps_source``, which record the rule applied.
        """
        lookup = self.departments.select("dep", "mean_lat", "mean_lon", "mode_gps")
        source_cols = (
            {f"{name}_source": self._source(name) for name in _FITTED_COLUMNS}
            if with_sources
            else {}
        )
        imputed_cols = {
            name: coalesce(name, self._fill(name)) for name in _FITTED_COLUMNS
        }
        imputed = (
            lookup.attach(df, ["dep"])
            .withColumns(imputed_cols | source_cols)
            .select(*df.columns, *source_cols)
        )
        return impute_constants(imputed, {"dep": self._fallback("dep"), **constants})

    def report(self) -> DataFrame:
        """Report each department's missing-value counts before imputation and the fill values used."""
        return self.departments.table.select(
            "dep",
            "n_rows",
            *[
                (col("n_rows") - col(f"n_{name}")).alias(f"n_{name}_missing")
                for name in _COUNTED_COLUMNS
            ],
            *[self._fill(name).alias(f"fill_{name}") for name in _FITTED_COLUMNS],
        )
