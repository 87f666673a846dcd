"""CUSIP and ticker history per stock, and entity resolution of stocks into companies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    struct,
    substring,
    substring_index,
)

from panelforge.functions.cells import trim_to_null
from panelforge.operators.components import connected_components
from panelforge.operators.headers import add_missing_columns
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.scratch import materialize

# The ninth character of a CUSIP is only a check digit.
CODE_LENGTH = 8


def identifier_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a link table of each stock's CUSIPs and tickers with their effective date ranges."""
    return identifier_spells(Inputs(spark, data_dir, settings).stock_panel())


def link_company_identifiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group stocks into companies across share classes, CUSIP changes and successions."""
    inputs = Inputs(spark, data_dir, settings)
    return resolve_companies(inputs.stock_panel(), inputs.fundamentals(only=[]))


def identifier_spells(panel_df: DataFrame) -> DataFrame:
    """Collapse a stock's consecutive rows with the same ``cusip`` and ``ticker`` into one spell.

    Blank values are forward-filled per stock, and missing months do not end a spell.
    """
    id_cols = ["cusip", "ticker"]
    stock_window = Window.partitionBy("stock_id").orderBy("date")
    cumulative_window = stock_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = add_missing_columns(panel_df, id_cols, "string").withColumns(
        {
            name: last(trim_to_null(name), ignorenulls=True).over(cumulative_window)
            for name in id_cols
        }
    )
    identifiers = struct(*id_cols)
    flagged_df = filled_df.withColumn(
        "starts", ~identifiers.eqNullSafe(lag(identifiers).over(stock_window))
    )
    numbered_df = flagged_df.withColumn(
        "spell_number", count_if("starts").over(cumulative_window).cast("int")
    )
    spells_df = numbered_df.groupBy("stock_id", "spell_number", *id_cols).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_rows"),
    )
    replaced_on = lead("first_date").over(
        Window.partitionBy("stock_id").orderBy("spell_number")
    )
    return spells_df.select(
        *spells_df.columns[:-1], replaced_on.alias("replaced_on"), "n_rows"
    )


def resolve_companies(panel_df: DataFrame, fundamentals_df: DataFrame) -> DataFrame:
    """Map each stock to a company, defined as a connected component of the identifier graph.

    Stock rows link a stock to its firm id and CUSIPs, and fundamentals reports link a CUSIP to a
    ``gvkey``. ``company_id`` is the smallest stock id in the component.
    """
    members_df = connected_components(
        _build_identifier_edges(panel_df, fundamentals_df)
    ).select(
        "component",
        substring_index("node", ":", 1).alias("kind"),
        expr("IF(node LIKE 'stock:%', bigint(substr(node, 7)), NULL) AS stock_id"),
    )
    # Materialize both sides so that Spark can split a join skewed by a very large company.
    members_df = materialize(members_df, "company-members")
    companies_df = members_df.groupBy("component").agg(
        F.min("stock_id").alias("company_id"),
        expr("count_if(kind = 'stock') AS n_stocks"),
        expr("count_if(kind = 'code') AS n_codes"),
        expr("count_if(kind = 'gvkey') AS n_gvkeys"),
    )
    stocks_df = members_df.filter("kind = 'stock'").select("stock_id", "component")
    return stocks_df.join(materialize(companies_df, "companies"), "component").drop(
        "component"
    )


def _build_identifier_edges(
    panel_df: DataFrame, fundamentals_df: DataFrame
) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges, including a self-loop for each stock."""
    id_cols = ["firm_id", "cusip", "hdr_cusip"]
    listings_df = (
        add_missing_columns(panel_df, id_cols, "string")
        .select("stock_id", *id_cols)
        .distinct()
    )
    reports_df = add_missing_columns(fundamentals_df, ["gvkey"], "string").select(
        "cusip", "gvkey"
    )

    stock_node = _node_id("stock", col("stock_id").cast("string"))
    firm_node = _node_id("firm", trim_to_null("firm_id"))
    target_nodes = [
        stock_node,
        firm_node,
        _cusip_node_id("cusip"),
        _cusip_node_id("hdr_cusip"),
    ]
    edges_df = listings_df.select(
        stock_node.alias("source"), explode(array(*target_nodes)).alias("target")
    )
    edges_df = edges_df.union(
        reports_df.select(
            _cusip_node_id("cusip"), _node_id("gvkey", trim_to_null("gvkey"))
        )
    )
    return edges_df.dropna().distinct()


def _node_id(node_type: str, identifier: Column) -> Column:
    return concat(lit(f"{node_type}:"), identifier)


def _cusip_node_id(col_name: str) -> Column:
    return _node_id("code", substring(trim_to_null(col_name), 1, CODE_LENGTH))
