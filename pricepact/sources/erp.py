"""Convert between raw ERP tables, stored individually in the warehouse, and the extracts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from pricepact.operators.joins import join_aggregate, union_all
from pricepact.sources.schemas import SCHEMAS

# Source ERP tables for each extract. Multiple tables are unioned and distinguished by `source`.
_EXTRACT_TABLES = {
    "customer_accounts": ("kna1",),
    "hierarchy_links": ("knvh",),
    "agreements": ("kona",),
    "agreement_scopes": ("a515", "a516", "a518"),
    "agreement_conditions": (
        "a524",
        "a525",
        "a526",
        "a527",
        "a528",
        "a529",
        "a530",
        "a586",
        "a587",
    ),
    "price_records": ("a729", "a942", "a944", "a911", "a662"),
    "condition_rates": ("konp",),
    "materials": ("mara",),
    "stock_valuations": ("mbew",),
    "invoice_lines": ("vbrp",),
    "quote_requests": ("quote_requests",),
}

# ERP tables that are nested as array columns. Their keys allow one element per sales area,
# language or plant, so the arrays stay small.
_ARRAY_COLUMN_TABLES = {"sales_areas": "knvv", "texts": "makt", "plants": "marc"}

# Maps each kind of code to its (ERP table, code column, description column).
_TEXT_TABLES = {
    "cot": ("tkukt", "customer_classific_kukla", "description_vtext"),
    "vertical_market": ("zzbran6t", "vertical_mkt_attrib_zzbran6", "description_vtext"),
    "district": ("t171t", "sales_district_bzirk", "district_name_bztxt"),
    "condition_type": ("t685t", "condition_type_kschl", "name_vtext"),
    "material_group": ("t023t", "material_group_matkl", "material_grp_desc_2_wgbez60"),
    "material_type": ("t134t", "material_type_mtart", "material_type_descr_mtbez"),
    "material_status": ("t141t", "plantspmatl_status_mmsta", "description_mtstb"),
    "supplier": ("lfa1", "vendor_lifnr", "name_name1"),
    "location": ("zvlocation", "plant_location", None),
}


class ErpTable(NamedTuple):
    name: str
    rows: DataFrame
    key: str


def split_into_erp_tables(
    read_extract: Callable[[str], DataFrame],
) -> Iterator[ErpTable]:
    """Yield the ERP tables that `assemble_extract` reads, excluding the non-ERP quote requests."""
    for name, tables in _EXTRACT_TABLES.items():
        if name == "quote_requests":
            continue
        df = read_extract(name)
        key = df.columns[0]
        array_cols = [column for column in df.columns if column in _ARRAY_COLUMN_TABLES]
        for table in tables:
            table_df = (
                df.filter(col("source") == table.upper()) if len(tables) > 1 else df
            )
            yield ErpTable(table, table_df.drop("source", *array_cols), key)
        for column in array_cols:
            yield ErpTable(
                _ARRAY_COLUMN_TABLES[column],
                df.select(key, inline(array_compact(column))),
                key,
            )
    for kind, (table, code_col, text_col) in _TEXT_TABLES.items():
        texts_df = read_extract("code_texts").filter(col("kind") == kind).drop("kind")
        renames = {"code": code_col, "description": text_col or "description"}
        yield ErpTable(table, texts_df.withColumnsRenamed(renames), code_col)


def assemble_extract(
    name: str, read_erp_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Build the named extract, using `read_erp_table` to read ERP tables by lowercase name.

    The ERP has no descriptions for markets and submarkets, so those come from text files.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    if name == "code_texts":
        source_dfs = [
            read_erp_table(table).withColumns(
                {
                    "kind": lit(kind),
                    "code": col(code_col),
                    "description": expr(text_col or "NULL"),
                }
            )
            for kind, (table, code_col, text_col) in _TEXT_TABLES.items()
        ]
    else:
        tagged_dfs = (
            read_erp_table(table).withColumn("source", lit(table.upper()))
            for table in _EXTRACT_TABLES[name]
        )
        source_dfs = [
            _with_array_columns(df, schema, read_erp_table) for df in tagged_dfs
        ]
    return union_all(_conform_to_schema(df, schema) for df in source_dfs)


def _with_array_columns(
    df: DataFrame, schema: StructType, read_erp_table: Callable[[str], DataFrame]
) -> DataFrame:
    key = schema.fields[0]
    for field in schema:
        if field.name in _ARRAY_COLUMN_TABLES:
            element_type = field.dataType.elementType
            elements_df = _conform_to_schema(
                read_erp_table(_ARRAY_COLUMN_TABLES[field.name]),
                StructType([key, *element_type]),
            )
            array_col = collect_list(struct(*element_type.names)).alias(field.name)
            df = join_aggregate(
                df, elements_df.groupBy(key.name).agg(array_col), [key.name], "left"
            )
    return df


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, filling missing columns with nulls."""
    missing_cols = {name: lit(None) for name in schema.names if name not in df.columns}
    filled_df = df.withColumns(missing_cols)
    return filled_df.select(*(col(field.name).cast(field.dataType) for field in schema))
