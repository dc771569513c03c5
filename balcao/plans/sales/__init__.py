"""Sales jobs: load the cleaned sales and targets tables and answer the indicators.

Each function takes the session and the folder holding the raw tables
(``sale_records``, ``state_targets``) and returns a DataFrame. The indicator
functions clean the raw lines on the fly, exactly as the load does, so they
answer from the source without a prior load; in production, point them at the
loaded table with :func:`read_sales_table` and the year partitions prune the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balcao.functions.dates import parse_strict_timestamp, require_timestamp
from balcao.operators import sales_indicators as indicators
from balcao.operators import sales_patterns as patterns
from balcao.operators.sales import (
    SALES_COLUMNS,
    SALES_HEADER_RENAMES,
    TARGET_COLUMNS,
    clean_sales,
    conform,
    conform_by_position,
    flag_outliers,
    unparseable_dates,
)
from balcao.operators.joins import materialize
from balcao.session import shared_path
from balcao.sources.csv import read_csv
from balcao.sources.sinks import replace_table
from balcao.sources.tables import SALE_RECORDS, read_table

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- inputs


def raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw sales lines with their declared types."""
    return read_table(spark, source_dir, "sale_records")


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned sales lines, as the load writes them, computed from the raw table."""
    return clean_sales(raw_sales(spark, source_dir))


def sales_calendar(spark: SparkSession, source_dir: str, strict: bool = True) -> DataFrame:
    """Raw lines with the order time parsed, ``ano``, ``mes`` and the outlier flag; no prices.

    Indicators that never read revenue use this and skip the price fill. As in
    the load, a line whose order time does not parse fails the job; with
    ``strict=False`` it gets null instead, for data-quality views.
    """
    raw = raw_sales(spark, source_dir)
    parsed = require_timestamp("data") if strict else parse_strict_timestamp("data")
    return raw.withColumns(
        {
            "data": parsed,
            "ano": F.year(parsed).cast("int"),
            "mes": F.month(parsed).cast("int"),
            "flag_outlier_qtd": flag_outliers("quantidade"),
        }
    )


def targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly targets, columns bound by position."""
    return conform_by_position(read_table(spark, source_dir, "state_targets"), TARGET_COLUMNS)


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw sales lines from the CSV export with its original headers, typed like ``sale_records``."""
    header_types = {h: SALE_RECORDS[name] for h, name in SALES_HEADER_RENAMES.items()}
    return conform(read_csv(spark, path, header_types, line_breaks=True), SALES_HEADER_RENAMES)


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """The monthly targets CSV, columns bound by position whatever its header says."""
    raw = read_csv(spark, path).drop("_source_file", "_source_order")
    return conform_by_position(raw, TARGET_COLUMNS)


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """The loaded sales table; filters on ``ano`` prune whole year folders."""
    return spark.read.parquet(path).select(*SALES_COLUMNS)


# ------------------------------------------------------------------ loads


def require_parseable_times(raw: DataFrame) -> None:
    """Fail, quoting a few examples, when an order time does not parse; reads one column."""
    bad = unparseable_dates(raw)
    if not bad.isEmpty():
        sample = [r[0] for r in bad.limit(5).collect()]
        raise ValueError(f"sales lines with an unparseable order time, for example {sample}")


def load_sales(spark: SparkSession, source_dir: str, table_path: str) -> DataFrame:
    """Clean all sales lines and fully replace the sales table at ``table_path``, partitioned by year.

    The order times are checked first (one column is read), so a bad line
    fails the job before the old table is touched.
    """
    raw = raw_sales(spark, source_dir)
    require_parseable_times(raw)
    replace_table(clean_sales(raw), table_path, partition_by=("ano",))
    log.info("sales table replaced at %s", table_path)
    return read_sales_table(spark, table_path)


def load_targets(spark: SparkSession, source_dir: str, table_path: str) -> DataFrame:
    """Fully replace the targets table at ``table_path``; every row is kept as it is."""
    replace_table(targets(spark, source_dir), table_path)
    return spark.read.parquet(table_path).select(*TARGET_COLUMNS)


def load_sales_from_csv(spark: SparkSession, export_path: str, targets_path: str, out_dir: str) -> dict[str, str]:
    """The sales job from its original files: the sales export and the targets CSV, loaded under ``out_dir``.

    Both tables are computed in full before either is replaced, so a file that
    can't be read leaves them as they were.
    """
    raw = materialize(read_sales_export(spark, export_path))
    require_parseable_times(raw)
    sales, goals = materialize(clean_sales(raw)), materialize(read_targets_csv(spark, targets_path))
    paths = {"vendas": f"{out_dir.rstrip('/')}/vendas", "metas": f"{out_dir.rstrip('/')}/metas"}
    replace_table(sales, paths["vendas"], partition_by=("ano",), written=True)
    replace_table(goals, paths["metas"], written=True)
    return paths


def sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the cleaned sales table in the shared folder, where other jobs find it, and return it."""
    return load_sales(spark, source_dir, shared_path(spark, "tables", "vendas"))


def targets_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the targets table in the shared folder, where other jobs find it, and return it."""
    return load_targets(spark, source_dir, shared_path(spark, "tables", "metas"))


# ------------------------------------------------------------- indicators


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: all revenue of lines without quantity errors, rounded to cents."""
    return indicators.total_revenue(sales_lines(spark, source_dir))


def total_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: the sum of every monthly state target."""
    return indicators.total_target(targets(spark, source_dir))


def revenue_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue against the total target of each month, with attainment, in time order."""
    return indicators.revenue_vs_target(sales_lines(spark, source_dir), targets(spark, source_dir))


def best_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month with the highest attainment against target."""
    return indicators.best_month(sales_lines(spark, source_dir), targets(spark, source_dir))


def top_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attainment of the ten states with the most revenue, by attainment."""
    return indicators.top_attainment(sales_lines(spark, source_dir), targets(spark, source_dir), "estado", 10)


# Twelve-month window: sales from midnight on 30 June 2025, targets July 2025 to June 2026.
WINDOW_SALES_FROM = "2025-06-30 00:00:00"
WINDOW_TARGET_MONTHS = ((2025, 7), (2026, 6))


def top_attainment_12m(spark: SparkSession, source_dir: str) -> DataFrame:
    """As top_attainment, over the twelve-month target window and the sales from 30 June 2025 on."""
    return indicators.top_attainment(
        sales_lines(spark, source_dir),
        targets(spark, source_dir),
        "estado",
        10,
        sales_from=WINDOW_SALES_FROM,
        target_months=WINDOW_TARGET_MONTHS,
    )


def yoy_growth_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue growth from 2024 to 2025 per product category."""
    return indicators.yoy_growth(sales_lines(spark, source_dir), "categoria_produto")


def yoy_growth_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue growth from 2024 to 2025 per sales channel."""
    return indicators.yoy_growth(sales_lines(spark, source_dir), "canal")


def yoy_growth_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue growth from 2024 to 2025 per state."""
    return indicators.yoy_growth(sales_lines(spark, source_dir), "estado")


def yoy_growth_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of 2024 and 2025 and the growth between them."""
    return indicators.yoy_growth_total(sales_lines(spark, source_dir))


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, margin, margin rate and revenue share per product category."""
    return indicators.margin_by(sales_lines(spark, source_dir), "categoria_produto")


def margin_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, margin, margin rate and revenue share per sales channel."""
    return indicators.margin_by(sales_lines(spark, source_dir), "canal")


def margin_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, margin, margin rate and revenue share per state."""
    return indicators.margin_by(sales_lines(spark, source_dir), "estado")


def single_order_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of identified e-commerce customers with exactly one order."""
    return indicators.single_order_rate(sales_calendar(spark, source_dir))


def delivery_status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-commerce lines per delivery status and their share."""
    return indicators.delivery_status_share(sales_calendar(spark, source_dir))


def delivery_status_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, e-commerce lines per delivery status and their share within the state."""
    return indicators.delivery_status_by_state(sales_calendar(spark, source_dir))


def negative_feedback_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery status, e-commerce lines with a complaint phrase and their share."""
    return indicators.negative_feedback_rate(sales_calendar(spark, source_dir))


def negative_feedback_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel, lines with feedback, complaints and their share."""
    return indicators.negative_feedback_by_channel(sales_calendar(spark, source_dir))


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue history with the seasonal forecast for July to December 2026."""
    return indicators.revenue_forecast(sales_lines(spark, source_dir))


def revenue_forecast_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seasonal forecast for July to December 2026 per state."""
    return indicators.revenue_forecast_by_state(sales_lines(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and distinct orders per month."""
    return indicators.monthly_revenue(sales_lines(spark, source_dir))


def top_states_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten states with the most revenue, numbered."""
    return indicators.top_by_revenue(sales_lines(spark, source_dir), "estado", 10)


def revenue_vs_target_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue against target per state and month present on both sides."""
    return indicators.revenue_vs_target_by_state(sales_lines(spark, source_dir), targets(spark, source_dir))


def seasonal_month_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each calendar month's mean monthly revenue over 2024 and 2025."""
    return indicators.seasonal_month_means(sales_lines(spark, source_dir))


def customer_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, revenue and first and last purchase per identified customer."""
    return indicators.customer_order_counts(sales_lines(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of identified customers with two or more orders, per sales channel."""
    return indicators.repeat_purchase_rate(sales_calendar(spark, source_dir), "canal")


def monthly_active_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct identified customers per month."""
    return indicators.monthly_active_customers_approx(sales_calendar(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back in each later month."""
    return patterns.customer_cohorts(sales_calendar(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that share orders, with the lift over chance, for kits and recommendations."""
    return patterns.products_bought_together(sales_calendar(spark, source_dir))


def revenue_growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What drove each category's revenue from 2024 to 2025: units sold, prices, or products that came and went."""
    return patterns.growth_drivers(sales_lines(spark, source_dir), 2024, 2025)


def sales_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales that exact filters miss because a label is spelled with other case, accents or outer spaces."""
    return patterns.label_variants(sales_lines(spark, source_dir))


def city_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw city spelling, its canonical name and its line count."""
    return indicators.city_canonical(raw_sales(spark, source_dir))


def price_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, the mean price that fills missing prices and how many lines it fills."""
    return indicators.price_imputation(raw_sales(spark, source_dir))


def quantity_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel, lines and quantity typing errors (100 units or more)."""
    return indicators.quantity_outliers(raw_sales(spark, source_dir))


def sales_month_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per month of the parsed order time, with the first and last time."""
    return indicators.sales_month_lines(sales_calendar(spark, source_dir, strict=False))


def target_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-months with sales but no target, or a target but no sales."""
    return indicators.target_coverage_gaps(sales_calendar(spark, source_dir), targets(spark, source_dir))


# ------------------------------------------------------------------ report

# The thirteen indicators of the sales report, in presentation order. Each takes the lines,
# their revenue summary and the targets; the revenue indicators read the small summary.
REPORT_INDICATORS = (
    ("receita_total", lambda lines, summary, t: indicators.total_revenue(summary)),
    ("meta_total", lambda lines, summary, t: indicators.total_target(t)),
    ("receita_vs_meta", lambda lines, summary, t: indicators.revenue_vs_target(summary, t)),
    ("melhor_mes_historico", lambda lines, summary, t: indicators.best_month(summary, t)),
    ("ranking_estados_grandes_meta", lambda lines, summary, t: indicators.top_attainment(summary, t, "estado", 10)),
    (
        "ranking_estados_grandes_metas_12m",
        lambda lines, summary, t: indicators.top_attainment(
            summary.where("_in_window"), t, "estado", 10, target_months=WINDOW_TARGET_MONTHS
        ),
    ),
    ("crescimento_anual_categoria", lambda lines, summary, t: indicators.yoy_growth(summary, "categoria_produto")),
    ("crescimento_anual_canal", lambda lines, summary, t: indicators.yoy_growth(summary, "canal")),
    ("margem_receita_categoria", lambda lines, summary, t: indicators.margin_by(summary, "categoria_produto")),
    ("clientes_pedido_unico", lambda lines, summary, t: indicators.single_order_rate(lines)),
    ("status_entrega_percentual", lambda lines, summary, t: indicators.delivery_status_share(lines)),
    ("atraso_feedback_negativo", lambda lines, summary, t: indicators.negative_feedback_rate(lines)),
    ("projecao_receita", lambda lines, summary, t: indicators.revenue_forecast(summary)),
)


def indicator_report(sales: DataFrame, target_rows: DataFrame) -> DataFrame:
    """All thirteen indicators stacked into one table.

    Columns: ``indicador`` (name), ``ordem`` (row position within the
    indicator, following its sort) and ``linha`` (the row as JSON, with its own
    column names). The nine revenue indicators read one revenue summary, written
    once to the shared checkpoint folder, so the sales lines are scanned once
    for all of them; three more read the lines for customers, delivery status
    and feedback. Every indicator is aggregated before it is stacked, so the
    report is small whatever the size of the sales table.
    """
    summary = materialize(indicators.revenue_summary(sales, WINDOW_SALES_FROM))
    parts = []
    for name, build in REPORT_INDICATORS:
        result = build(sales, summary, target_rows)
        # The monotonically increasing id follows the sorted row order of each small result.
        parts.append(
            result.select(
                F.lit(name).alias("indicador"),
                F.monotonically_increasing_id().alias("_pos"),
                F.to_json(F.struct(*[F.col(c) for c in result.columns])).alias("linha"),
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    order = F.row_number().over(Window.partitionBy("indicador").orderBy("_pos"))
    return stacked.select("indicador", order.cast("int").alias("ordem"), "linha")


def sales_indicator_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load sales and targets, compute all thirteen indicators from the loaded tables and publish the report."""
    sales = sales_load(spark, source_dir)
    target_rows = targets_load(spark, source_dir)
    report_path = shared_path(spark, "tables", "relatorio_indicadores")
    replace_table(indicator_report(sales, target_rows), report_path)
    return spark.read.parquet(report_path)
