"""Multi-table runs: cleaning, segmentation, dashboard refresh and export ingest.

Each run reads raw exports with declared schemas, shares one materialised
copy of the numbered lines between all its outputs (a reliable checkpoint in
the cluster's shared folder, never a local one), writes every table into a
fresh run folder, checks each written table, and only then marks the run
complete. Each returns one row per written table with its row count.
"""

from __future__ import annotations

from inspect import signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import buyers, charts, cleaning, comparisons, insights, rfm, summaries
from tillroll.operators.channels import B2B, B2C, split_channels
from tillroll.operators.orders import assign_order_ids, lines_of, number_orders
from tillroll.plans import jobs
from tillroll.sources.csv import read_csv_exports
from tillroll.sources.raw import LINE_SCHEMA, RAW_SCHEMAS, SALE_COLUMNS, check_schema, read_raw, table_path
from tillroll.sources.tables import file_state, finish_run, latest_run, resume_run, start_run, write_verified
from tillroll.session import checkpoint_root, write_intermediate

RESULT_SCHEMA = "output string, rows bigint"

CHANNEL_TABLES = [
    "sales",
    "total_by_order",
    "order_by_date",
    "order_by_month",
    "total_by_product",
    "total_by_customer",
    "total_by_store",
]
CLEAN_TABLES = [
    "customer", "store", "employee", "product", "non_retail", "customer_per_store", "rfm",
    *[f"{prefix}_{name}" for prefix in ("b2c", "b2b") for name in CHANNEL_TABLES],
]
SEGMENT_TABLES = ["segment", "segment_count"]


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _result(spark: SparkSession, written: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(written, RESULT_SCHEMA)


def retail_clean_run(
    spark: SparkSession,
    data_dir: str,
    as_of_year: int = 2022,
    line_threshold: int = 1000,
    as_of: str = "2022-05-01",
) -> DataFrame:
    """Raw exports to the cleaned star schema, channel split and every sales summary.

    Writes 21 verified tables: customer, store, employee, product, non_retail,
    customer_per_store, rfm, and b2c_/b2b_ sales, total_by_order,
    order_by_date, order_by_month, total_by_product, total_by_customer,
    total_by_store. Tables written before a failure stay in place, but the
    run is not marked complete.
    """
    made_from = _raw_state(spark, data_dir, as_of_year, line_threshold, as_of)
    raw = {name: read_raw(spark, data_dir, name) for name in RAW_SCHEMAS}
    customer = _materialise(cleaning.clean_customer(raw["pos_customer"], as_of_year))
    store = cleaning.clean_store(raw["pos_store"])
    employee = cleaning.clean_employee(raw["pos_employee"])
    product = cleaning.clean_product(raw["pos_product"])
    sales = write_intermediate(cleaning.clean_sales(raw["pos_line"]), "clean-sales")
    numbered = number_orders(split_channels(sales, line_threshold))
    lines, orders = lines_of(numbered), summaries.total_by_order(numbered)
    daily = write_intermediate(summaries.order_by_date(orders), "daily-totals")
    # Each summary is made once, then split into two tables that are written and compared.
    per_channel = {
        "sales": lines,
        "total_by_order": orders,
        "order_by_date": daily,
        "order_by_month": summaries.order_by_month(daily),
        "total_by_product": write_intermediate(summaries.total_by_product(lines, product), "product-totals"),
        "total_by_customer": write_intermediate(summaries.total_by_customer(lines, customer), "customer-totals"),
        "total_by_store": write_intermediate(summaries.total_by_store(lines, store), "store-totals"),
    }
    b2c_orders = numbered.where(F.col("channel") == B2C).drop("channel")
    tables: list[tuple[str, DataFrame]] = [
        ("customer", customer),
        ("store", store),
        ("employee", employee),
        ("product", product),
        ("non_retail", summaries.non_retail_orders(lines)),
        ("customer_per_store", summaries.customer_per_store(customer, store)),
        ("rfm", write_intermediate(rfm.rfm_metrics(b2c_orders, as_of), "rfm-metrics")),
    ]
    for prefix, channel in (("b2c", B2C), ("b2b", B2B)):
        for name in CHANNEL_TABLES:
            df = per_channel[name]
            tables.append((f"{prefix}_{name}", df.where(F.col("channel") == channel).drop("channel")))
    run_dir = start_run(spark, data_dir, "retail_clean")
    written = [(name, write_verified(df, f"{run_dir}/{name}")) for name, df in tables]
    finish_run(spark, run_dir, made_from)
    return _result(spark, written)


def _raw_state(spark: SparkSession, data_dir: str, *parameters) -> str:
    """What a run over the raw exports is made from: the state of their files, and its parameters."""
    return " ".join(map(str, [file_state(spark, [table_path(data_dir, n) for n in RAW_SCHEMAS]), *parameters]))


def _still_there(spark: SparkSession, run_dir: str, tables: list[str]) -> bool:
    """Whether all tables of a run can be read; whoever keeps the storage may have removed old ones."""
    try:
        for name in tables:
            spark.read.parquet(f"{run_dir}/{name}")
    except AnalysisException:
        return False
    return True


def _clean_run(spark: SparkSession, data_dir: str) -> str:
    """Folder of a complete cleaning run of the present exports; cleans them if there is none."""
    defaults = [p.default for p in signature(retail_clean_run).parameters.values()][2:]
    made_from = _raw_state(spark, data_dir, *defaults)
    run_dir = latest_run(spark, data_dir, "retail_clean", made_from)
    if run_dir is None or not _still_there(spark, run_dir, CLEAN_TABLES):
        retail_clean_run(spark, data_dir)
        run_dir = latest_run(spark, data_dir, "retail_clean", made_from)
    if run_dir is None:
        raise RuntimeError("the raw exports changed while they were cleaned")
    return run_dir


def rfm_segment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM metrics of a cleaning run to scores, segments and segment counts.

    The cleaning run is the newest one made from the raw exports as they are
    now; if there is none, the exports are cleaned first.
    Scores are materialised before anything is written, so a repeated
    quantile edge fails the run with no table written.
    """
    _, written = _segment(spark, data_dir, _clean_run(spark, data_dir))
    return _result(spark, written)


def _segment(spark: SparkSession, data_dir: str, clean_dir: str) -> tuple[str, list[tuple[str, int]]]:
    """Segment the customers of one cleaning run; returns the new run's folder and its row counts."""
    metrics = spark.read.parquet(f"{clean_dir}/rfm")
    segments = _materialise(rfm.rfm_segments(rfm.rfm_scores(metrics)))
    counts = rfm.segment_count(segments)
    run_dir = start_run(spark, data_dir, "rfm_segment")
    written = [
        ("segment", write_verified(segments, f"{run_dir}/segment")),
        ("segment_count", write_verified(counts, f"{run_dir}/segment_count")),
    ]
    finish_run(spark, run_dir, clean_dir)
    return run_dir, written


def newest_tables(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folders of a cleaning run of the present exports and of its segmentation, made now if there are none."""
    clean_dir = _clean_run(spark, data_dir)
    segment_dir = latest_run(spark, data_dir, "rfm_segment", clean_dir)
    if segment_dir is None or not _still_there(spark, segment_dir, SEGMENT_TABLES):
        segment_dir, _ = _segment(spark, data_dir, clean_dir)
    return clean_dir, segment_dir


def chart_data_run(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Every B2C chart dataset, read from one cleaning run of the present exports and its segmentation."""
    clean_dir, segment_dir = newest_tables(spark, data_dir)

    def table(folder: str, name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    store_totals = table(clean_dir, "b2c_total_by_store")
    customer_totals = table(clean_dir, "b2c_total_by_customer")
    product_totals = table(clean_dir, "b2c_total_by_product")
    daily = table(clean_dir, "b2c_order_by_date")
    monthly = table(clean_dir, "b2c_order_by_month")
    segments = table(segment_dir, "segment")
    counts = table(segment_dir, "segment_count")
    datasets = [
        ("store_share", charts.store_share(store_totals)),
        ("store_centroid", charts.store_centroid(store_totals)),
        ("store_markers", charts.store_markers(store_totals)),
        ("sales_trend", charts.sales_trend(daily, monthly)),
        ("customer_histogram", charts.customer_histogram(customer_totals, bins)),
        ("product_histogram", charts.product_histogram(product_totals, bins)),
        ("box_stats", charts.totals_box_stats(customer_totals, product_totals)),
        ("gender_share", charts.gender_share(customer_totals)),
        ("sales_by_age_gender", charts.sales_by_age_gender(customer_totals)),
        ("age_density_by_gender", charts.age_density_by_gender(customer_totals)),
        ("product_mix", charts.product_mix(product_totals)),
        ("sales_by_group_category", charts.sales_by_group_category(product_totals)),
        ("sales_by_cost_bin", charts.sales_by_cost_bin(product_totals, bins)),
        ("segment_share", charts.segment_share(counts)),
        ("rfm_points", charts.rfm_points(segments)),
        ("segment_box_stats", charts.segment_box_stats(segments)),
    ]
    run_dir = start_run(spark, data_dir, "chart_data")
    written = [(name, write_verified(df, f"{run_dir}/{name}")) for name, df in datasets]
    finish_run(spark, run_dir)
    return _result(spark, written)


def management_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables that answer the management brief: data relations, customers, results, loyalty and staff.

    All come from one state of the raw exports: the run fails if their files
    change while it reads them.
    """
    made_from = _raw_state(spark, data_dir)
    run_dir = start_run(spark, data_dir, "management_report")
    written = []

    def write(name: str, df: DataFrame) -> DataFrame:
        # A few rows each: made once, then written and compared.
        df = write_intermediate(df, "report-tables")
        written.append((name, write_verified(df, f"{run_dir}/{name}")))
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

    lines = jobs.channel_lines(spark, data_dir)
    b2c_lines = jobs.b2c(lines)
    buyers = summaries.total_by_customer(lines, jobs.customers(spark, data_dir))
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(b2c_lines, jobs.AS_OF)))
    write("segment_count", rfm.segment_count(segments))
    write("orphan_key_counts", jobs.orphan_key_counts(spark, data_dir))
    write("age_gender_profile", charts.age_gender_profile(jobs.b2c(buyers)))
    margins = write("six_month_store_margin", insights.six_month_store_margin(lines, jobs.products(spark, data_dir)))
    write("store_profit_share", comparisons.store_profit_share(margins))
    write("monthly_cohort_retention", insights.monthly_cohort_retention(b2c_lines))
    staff = write("staff_q1_commission", insights.staff_q1_commission(lines))
    write("staff_q1_comparison", comparisons.staff_quarter_comparison(staff))
    if _raw_state(spark, data_dir) != made_from:
        raise RuntimeError("the raw exports changed while the report was made")
    finish_run(spark, run_dir, made_from)
    return _result(spark, written)


def clean_csv_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Cleaned sale lines of several CSV exports, read as one table."""
    columns = T.StructType([f for f in LINE_SCHEMA.fields if f.name in SALE_COLUMNS])
    return cleaning.clean_sales(read_csv_exports(spark, paths, columns, line_breaks=False))


def sales_export_ingest(spark: SparkSession, data_dir: str, line_threshold: int = 1000) -> DataFrame:
    """Clean, split and number the sale exports; write lines partitioned by channel and sale year.

    A late line lands in the year of its sale, not of its export file. The
    summary is read back from the written table, where each (channel, year)
    is its own folder.
    """
    sales = write_intermediate(cleaning.clean_sales(read_raw(spark, data_dir, "pos_line")), "clean-sales")
    lines = assign_order_ids(split_channels(sales, line_threshold))
    run_dir = start_run(spark, data_dir, "sales_lines")
    path = f"{run_dir}/lines"
    dated = lines.withColumn("year", F.year("time"))
    dated.write.mode("errorifexists").partitionBy("channel", "year").parquet(path)
    finish_run(spark, run_dir)
    # Data columns, then the partition columns, as Spark lays out a partitioned table.
    schema = T.StructType(
        [f for f in dated.schema.fields if f.name not in ("channel", "year")]
        + [T.StructField("channel", T.StringType()), T.StructField("year", T.IntegerType())]
    )
    written = spark.read.schema(schema).parquet(path)
    return written.groupBy("channel", F.col("year").cast(T.IntegerType()).alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("orders")
    )


def validate_sale_lines(raw: DataFrame) -> DataFrame:
    """Raw lines grouped by their columns, with a ``reason`` and a ``lines`` count.

    Reasons, the first that applies: ``null_field`` (a sale column is null),
    ``bad_flag`` (promo flag not exactly Y or N), ``duplicate`` (the cleaning
    would treat the line as equal to an earlier one, by export time then
    export file), else ``ok``. Of k lines that are one sale, exactly one is
    ``ok``: the ``ok`` lines are the ones the cleaning keeps.

    Identical raw lines are counted first (map-side), so a sale repeated very
    many times is one row before any shuffle by sale identity. The copies of a
    sale are then ranked where they meet, so the lines are shuffled twice in all.
    """
    from tillroll.operators.cleaning import SALE_IDENTITY, convert_sale_lines

    raw_columns = [c.name for c in LINE_SCHEMA.fields]
    copies = raw.groupBy(*raw_columns).agg(F.count(F.lit(1)).alias("_copies"))
    any_null = F.lit(False)
    for c in SALE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    fault = F.when(any_null, F.lit("null_field")).when(~F.col("promo_item_yn").isin("Y", "N"), F.lit("bad_flag"))
    judged = convert_sale_lines(copies).withColumn("_fault", fault)
    same_sale = Window.partitionBy("_fault", *SALE_IDENTITY).orderBy("exported_at", "export_file", *raw_columns)
    first = F.when(F.col("_fault").isNull() & (F.row_number().over(same_sale) == 1), 1).otherwise(0).cast(T.LongType())
    outcome = lambda reason, lines: F.struct(reason.alias("reason"), lines.alias("lines"))
    return (
        judged.withColumn("_first", first)
        .select(*raw_columns, F.inline(F.array(
            outcome(F.lit("ok"), F.col("_first")),
            outcome(F.coalesce("_fault", F.lit("duplicate")), F.col("_copies") - F.col("_first")),
        )))
        .where(F.col("lines") > 0)
    )


def one_row_a_line(counted: DataFrame, share: int = 10_000) -> DataFrame:
    """Every row as often as its ``lines`` says, without that column.

    Copies are made in shares that are first spread over all tasks, so a line
    exported a billion times is not written by one of them.
    """
    columns = [c for c in counted.columns if c != "lines"]
    shares = counted.withColumn("_share", F.explode(F.sequence(F.lit(0), F.floor((F.col("lines") - 1) / share))))
    return (
        shares.repartition(*columns, "_share")
        .withColumn("_copies", F.least(F.lit(share), F.col("lines") - F.col("_share") * share))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(*columns)
    )


def raw_sales_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by outcome per export file and quarantine every non-ok line.

    The file's own schema is checked against the declared one before any row
    is read.
    """
    path = table_path(data_dir, "pos_line")
    check_schema(spark.read.parquet(path), LINE_SCHEMA)
    judged = write_intermediate(validate_sale_lines(read_raw(spark, data_dir, "pos_line")), "judged-lines")
    run_dir = start_run(spark, data_dir, "sales_validation")
    quarantine = one_row_a_line(judged.where(F.col("reason") != "ok"))
    quarantine.write.mode("errorifexists").partitionBy("reason").parquet(f"{run_dir}/quarantine")
    finish_run(spark, run_dir)
    return judged.groupBy("export_file", "reason").agg(F.sum("lines").cast(T.LongType()).alias("lines"))


def verified_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned catalogue as CSV, read it back with its schema, fail unless equal."""
    from tillroll.sources.csv import write_csv_verified

    product = cleaning.clean_product(read_raw(spark, data_dir, "pos_product"))
    run_dir = start_run(spark, data_dir, "product_export")
    back = write_csv_verified(product, f"{run_dir}/product")
    finish_run(spark, run_dir)
    return back


def _export_glob(data_dir: str) -> str:
    """File-stream source pattern matching exactly the raw sale line export.

    A streaming file source watches a folder or glob; new exports dropped
    next to it would be picked up on a later trigger.
    """
    return f"{data_dir.rstrip('/')}/{{pos_line.parquet}}"


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale exports into an accepted-lines table and return it; a stopped run is continued."""
    from tillroll.streaming.ingest import ingest_sales

    made_from = file_state(spark, [table_path(data_dir, "pos_line")])
    run_dir = resume_run(spark, data_dir, "stream_ingest", made_from)
    result = ingest_sales(
        spark, _export_glob(data_dir), f"{run_dir}/lines", f"{run_dir}/checkpoint"
    )
    finish_run(spark, run_dir, made_from)
    return result


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale exports into daily totals per channel and return them; a stopped run is continued."""
    from tillroll.streaming.ingest import stream_daily_totals as run_stream

    made_from = file_state(spark, [table_path(data_dir, "pos_line")])
    run_dir = resume_run(spark, data_dir, "stream_daily", made_from)
    result = run_stream(
        spark,
        _export_glob(data_dir),
        f"{run_dir}/lines",
        f"{run_dir}/daily",
        f"{run_dir}/checkpoint",
    )
    finish_run(spark, run_dir, made_from)
    return result


def stream_late_line_alerts(spark: SparkSession, data_dir: str, max_days: int = 1) -> DataFrame:
    """Stream the sale exports and return the lines that came late; a stopped run is continued."""
    from tillroll.streaming.alerts import alert_late_lines

    made_from = f"{file_state(spark, [table_path(data_dir, 'pos_line')])} {max_days}"
    run_dir = resume_run(spark, data_dir, "late_line_alerts", made_from)
    result = alert_late_lines(
        spark, _export_glob(data_dir), f"{run_dir}/lines", f"{run_dir}/alerts", f"{run_dir}/checkpoint", max_days
    )
    finish_run(spark, run_dir, made_from)
    return result


def silent_stores(spark: SparkSession, data_dir: str, max_hours: int = 36) -> DataFrame:
    """Stream the sale exports and return when stores stopped sending; a stopped run is continued."""
    from tillroll.streaming.silence import watch_stores

    made_from = f"{file_state(spark, [table_path(data_dir, 'pos_line')])} {max_hours}"
    run_dir = resume_run(spark, data_dir, "silent_stores", made_from)
    result = watch_stores(
        spark, _export_glob(data_dir), f"{run_dir}/signs", f"{run_dir}/reports", f"{run_dir}/checkpoint", max_hours
    )
    finish_run(spark, run_dir, made_from)
    return result


def buyers_of_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the buyer summaries of all stores and months; return the buyers that each two stores share per quarter."""
    run_dir = start_run(spark, data_dir, "monthly_buyers")
    monthly = buyers.monthly_buyers(cleaning.clean_sales(read_raw(spark, data_dir, "pos_line")))
    monthly.write.mode("errorifexists").parquet(f"{run_dir}/buyers")
    finish_run(spark, run_dir)
    return buyers.shared_buyers(spark.read.schema(monthly.schema).parquet(f"{run_dir}/buyers"))
