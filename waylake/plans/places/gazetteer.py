"""Build the gazetteer: the populated places in a dump, enriched with province and region names."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    split,
)

from waylake.functions.text import strip_space, to_number
from waylake.operators.frames import with_pushdown_barrier
from waylake.schemas import GAZETTEER_SCHEMA, PLACE_FIELDS
from waylake.sources.inputs import Inputs

# Name of the gazetteer's Parquet dataset within its folder.
GAZETTEER_NAME = "localities_spain.parquet"

# Placeholder for a province or region with no match in the lookup tables.
UNKNOWN_AREA = "Desconocida"

# Feature codes for populated places, and the subset that are administrative seats.
LOCALITY_CODES = ("PPL", "PPLA", "PPLA2", "PPLA3", "PPLC", "PPLG")
SEAT_CODES = ("PPLA", "PPLA2", "PPLC", "PPLG")

# Spanish region names by code, for use when no region code table is supplied.
SPANISH_REGIONS = {
    "01": "Andalucía",
    "02": "Aragón",
    "03": "Asturias",
    "04": "Baleares",
    "05": "Canarias",
    "06": "Cantabria",
    "07": "Castilla-La Mancha",
    "08": "Castilla y León",
    "09": "Cataluña",
    "10": "Extremadura",
    "11": "Galicia",
    "12": "La Rioja",
    "13": "Madrid",
    "14": "Murcia",
    "15": "Navarra",
    "16": "País Vasco",
    "17": "Valencia",
    "18": "Ceuta",
    "19": "Melilla",
}

LOCALITY_VALUES = ("name", "province", "comunidad", "lat", "lon")


def build_region_table(
    spark: SparkSession, names: Mapping[str, str] = SPANISH_REGIONS
) -> DataFrame:
    """Build an ``admin1_code`` to ``comunidad`` lookup table from a mapping."""
    return spark.createDataFrame(
        list(names.items()), "admin1_code string, comunidad string"
    )


def parse_place_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its 19 tab-separated string fields; empty or missing ones are null."""
    field_exprs = (
        f"nullif(get(_fields, {i}), '') AS {name}"
        for i, name in enumerate(PLACE_FIELDS)
    )
    other_cols = (name for name in lines.columns if name != "line")
    return with_pushdown_barrier(lines, _fields=split("line", "\t")).selectExpr(
        *other_cols, *field_exprs
    )


def filter_numeric_coordinates(places: DataFrame) -> DataFrame:
    """Cast ``lat`` and ``lon`` to double and drop places where either is not numeric."""
    typed = places.withColumns({"lat": to_number("lat"), "lon": to_number("lon")})
    return typed.dropna(subset=["lat", "lon"])


def is_populated(feature_codes: tuple[str, ...] = LOCALITY_CODES) -> Column:
    """Return a predicate matching populated places with one of the given feature codes."""
    return (col("feature_class") == "P") & col("feature_code").isin(*feature_codes)


@dataclass(frozen=True, eq=False)
class GazetteerRules:
    """Rules for selecting localities and looking up their province and region names.

    The province join key is ``country`` followed by the ``province_key`` fields, separated by dots.
    Use ``("admin1_code", "admin2_code")`` for code files whose keys also include the region.
    """

    province_lines: DataFrame
    regions: DataFrame
    country: str = "ES"
    province_key: tuple[str, ...] = ("admin2_code",)
    feature_codes: tuple[str, ...] = LOCALITY_CODES
    unknown: str = UNKNOWN_AREA

    @classmethod
    def from_inputs(cls, inputs: Inputs) -> "GazetteerRules":
        return cls(inputs["province_lines"], inputs["region_codes"])

    def province_codes(self) -> DataFrame:
        """Return the country's ``code`` to ``province`` lookup, keeping the last line per code."""
        return (
            self.province_lines.select("line_no", split("line", "\t").alias("fields"))
            .selectExpr("line_no", "get(fields, 0) AS code", "get(fields, 1) AS name")
            .where(col("code").startswith(f"{self.country}.") & isnotnull("name"))
            .groupBy("code")
            .agg(strip_space(max_by("name", "line_no")).alias("province"))
        )

    def localities(self, places: DataFrame, *extra_cols: str) -> DataFrame:
        """Filter places to localities and select ``extra_cols`` followed by ``LOCALITY_VALUES``."""
        return (
            self.with_province(
                filter_numeric_coordinates(
                    places.where(is_populated(self.feature_codes))
                )
            )
            .join(self.regions, "admin1_code", "left")
            .fillna(self.unknown, ["comunidad"])
            .select(*extra_cols, *LOCALITY_VALUES)
        )

    def with_province(self, places: DataFrame) -> DataFrame:
        """Add a ``province`` column by looking up each place's province code."""
        keyed = places.withColumn("code", self._code(self.province_key))
        return keyed.join(self.province_codes(), "code", "left").fillna(
            self.unknown, ["province"]
        )

    def build(self, place_lines: DataFrame) -> DataFrame:
        """Build the gazetteer from a dump. Duplicate lines are kept, each with its ``line_no``."""
        return self.localities(parse_place_lines(place_lines), "line_no")

    def load_counts(self, place_lines: DataFrame) -> DataFrame:
        """Return a single row with the code and place counts after each stage of ``build``."""
        code_counts = self.province_codes().agg(count("*").alias("province_codes"))
        place_counts = parse_place_lines(place_lines.where("line != ''")).agg(
            count("*").alias("raw_places"),
            count_if(is_populated(self.feature_codes)).alias("populated_places"),
        )
        locality_counts = self.build(place_lines).agg(
            count("*").alias("localities"),
            count_if(col("province") == self.unknown).alias("unknown_province"),
            count_if(col("comunidad") == self.unknown).alias("unknown_comunidad"),
        )
        counts = code_counts.unionByName(place_counts, True).unionByName(
            locality_counts, True
        )
        return counts.agg(*(F.sum(name).alias(name) for name in counts.columns))

    def key_audit(self, place_lines: DataFrame) -> DataFrame:
        """Compare short-key and long-key lookups for each region and province code pair in use."""
        admin_cols = ("admin1_code", "admin2_code")
        codes = self.province_codes()
        return (
            filter_numeric_coordinates(
                parse_place_lines(place_lines).where(is_populated(self.feature_codes))
            )
            .groupBy(*admin_cols)
            .agg(count("*").alias("localities"))
            .withColumns(
                {
                    "short_key": self._code(admin_cols[1:]),
                    "long_key": self._code(admin_cols),
                }
            )
            .join(codes.toDF("short_key", "short_key_name"), "short_key", "left")
            .join(codes.toDF("long_key", "long_key_name"), "long_key", "left")
            .selectExpr(
                *admin_cols,
                "localities",
                "short_key_name",
                "long_key_name",
                "long_key_name IS NOT NULL AND short_key_name IS NULL AS recovered",
            )
        )

    def _code(self, fields: tuple[str, ...]) -> Column:
        key_parts = (part for field in fields for part in (lit("."), col(field)))
        return concat(lit(self.country), *key_parts)


def build_gazetteer_from_inputs(inputs: Inputs) -> DataFrame:
    """Build the gazetteer from the input tables using the default rules."""
    return GazetteerRules.from_inputs(inputs).build(inputs["place_lines"])


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gazetteer from ``folder``. ``line_no`` is null if the files lack that column."""
    return spark.read.schema(GAZETTEER_SCHEMA).parquet(f"{folder}/{GAZETTEER_NAME}")


def publish_gazetteer(gazetteer: DataFrame, folder: str) -> DataFrame:
    """Overwrite the gazetteer in ``folder`` and return the stored rows."""
    gazetteer.write.parquet(f"{folder}/{GAZETTEER_NAME}", mode="overwrite")
    return read_gazetteer(gazetteer.sparkSession, folder)


def preview_gazetteer(gazetteer: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` localities in file order."""
    return gazetteer.orderBy("line_no").limit(num_rows)
