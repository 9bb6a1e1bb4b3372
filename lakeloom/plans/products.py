"""Silver products from the ERP catalogue: tidy names and harmonised categories."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import _fold_text, fold_key, nfc, snake_case, squish, strip
from lakeloom.layout import Lakehouse
from lakeloom.operators.lookups import bounded_broadcast
from lakeloom.session import use_utc
from lakeloom.sources.raw import read_raw
from lakeloom.sources.tables import write_path

PRODUCT_COLUMNS = [
    "sku", "product_name", "category", "subcategory", "brand", "list_price", "unit_cost", "weight_g", "active", "updated_at",
]


def snake_case_values(products: DataFrame) -> DataFrame:
    return products.select("sku", snake_case("product_name").alias("name_snake"), snake_case("category").alias("category_snake"))


def harmonize_categories(df: DataFrame, column: str = "category", canonical: dict[str, str] | None = None) -> DataFrame:
    """raw -> category label for each distinct raw value of `column`, null included.

    A raw value's spelling is its stripped NFC form; spellings whose accent- and case-folded
    forms agree form a group. The group's label is a caller-supplied label when given (keyed by
    any spelling of the group), else the spelling found on the most rows, ties going to the
    least spelling in byte order. Only the distinct raw values (a handful) go through Python."""
    counts = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("__n"))
    spelled = counts.withColumn("__spelling", nfc(strip("raw"))).withColumn("__key", fold_key(F.col("__spelling")))
    # One row per distinct raw value: kept so the Python folding runs once per job, not once
    # per plan that reads the labels (size checks included).
    spelled = spelled.persist(StorageLevel.MEMORY_AND_DISK)
    by_spelling = spelled.filter(F.col("raw").isNotNull()).groupBy("__key", "__spelling").agg(F.sum("__n").alias("__n"))
    labels = by_spelling.groupBy("__key").agg(F.min(F.struct((-F.col("__n")).alias("n"), F.col("__spelling").alias("s"))).alias("__b"))
    labels = labels.select("__key", F.col("__b.s").alias("__label"))
    if canonical:
        spark = df.sparkSession
        given = spark.createDataFrame(
            [(_fold_text(k.strip()), v) for k, v in canonical.items()], "__key string, __given string"
        )
        labels = labels.join(given, "__key", "left").select(
            "__key", F.coalesce("__given", "__label").alias("__label")
        )
    out = spelled.join(bounded_broadcast(labels), "__key", "left")
    return out.select("raw", F.when(F.col("raw").isNotNull(), F.col("__label")).alias("category"))


def silver_products_frame(products: DataFrame, canonical: dict[str, str] | None = None) -> DataFrame:
    labels = harmonize_categories(products, "category", canonical)
    joined = products.join(bounded_broadcast(labels.withColumnRenamed("category", "__cat")), products.category.eqNullSafe(labels.raw), "left")
    return joined.select(
        "sku",
        squish("product_name").alias("product_name"),
        F.col("__cat").alias("category"),
        squish("subcategory").alias("subcategory"),
        squish("brand").alias("brand"),
        "list_price",
        "unit_cost",
        "weight_g",
        "active",
        "updated_at",
    )


def build_silver_products(spark: SparkSession, source_dir: str, lake: Lakehouse) -> str:
    use_utc(spark)
    path = lake.path("silver", "erp", "products")
    write_path(silver_products_frame(read_raw(spark, source_dir, "product_master")), path, mode="overwrite")
    return path


# --- what the product queries return, as SQL over the raw tables (DuckDB dialect) ------------

SNAKE_CASE_VALUES_SQL = """
SELECT sku, translate(lower(product_name), ' /.\\-', '_____') AS name_snake,
       translate(lower(category), ' /.\\-', '_____') AS category_snake
FROM product_master
"""

_HARMONIZED = """
WITH c AS (SELECT category AS raw, count(*) AS n FROM product_master GROUP BY 1),
s AS (SELECT raw, n, nfc_normalize(trim(raw)) AS spelling, lower(strip_accents(nfc_normalize(trim(raw)))) AS key FROM c),
by_spelling AS (SELECT key, spelling, sum(n) AS n FROM s WHERE raw IS NOT NULL GROUP BY 1, 2),
labels AS (SELECT key, spelling AS label FROM by_spelling QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, spelling) = 1)
SELECT s.raw, CASE WHEN s.raw IS NOT NULL THEN l.label END AS category FROM s LEFT JOIN labels l ON l.key = s.key"""

HARMONIZE_CATEGORIES_SQL = _HARMONIZED

SILVER_PRODUCTS_SQL = f"""
WITH h AS ({_HARMONIZED})
SELECT p.sku, regexp_replace(trim(p.product_name), '\\s+', ' ', 'g') AS product_name, h.category,
       regexp_replace(trim(p.subcategory), '\\s+', ' ', 'g') AS subcategory, regexp_replace(trim(p.brand), '\\s+', ' ', 'g') AS brand,
       p.list_price, p.unit_cost, p.weight_g, p.active, p.updated_at
FROM product_master p LEFT JOIN h ON h.raw IS NOT DISTINCT FROM p.category
"""
