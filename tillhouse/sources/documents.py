"""Extract tables from documents, each stored as a row with an array of page texts in `pages`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import repartition_if_small
from tillhouse.sources.unknown import UNKNOWN_FIELDS_COLUMN, unknown_fields

# Maps a page's text to its table: an array of rows, header first, each an array of cells.
PageExtractor = Callable[[Column], Column]


def tab_separated_table(page: Column) -> Column:
    """Split a page's tab-separated lines into cells. Titles and footers contain no tabs and are skipped."""
    lines = F.filter(F.split(page, "\n"), lambda line: line.contains("\t"))
    return F.transform(lines, lambda line: F.split(line, "\t"))


def extract_table_rows(
    documents: DataFrame, extractor: PageExtractor = tab_separated_table
) -> DataFrame:
    """Return the table rows of every page, with `page_no`, `row_no`, `cells` and the page's `header`."""
    metadata_columns = [name for name in documents.columns if name != "pages"]
    pages = repartition_if_small(
        documents.select(
            *metadata_columns, F.posexplode("pages").alias("page_index", "page")
        )
    )
    data_rows = F.posexplode(F.slice("table", 2, F.size("table"))).alias(
        "line_index", "cells"
    )
    return (
        pages.withColumn("table", extractor(F.col("page")))
        .withColumn("header", F.get("table", 0))
        .select(*metadata_columns, "page_index", "header", data_rows)
        .select(
            *metadata_columns,
            (F.col("page_index") + 1).alias("page_no"),
            (F.col("line_index") + 1).alias("row_no"),
            "header",
            "cells",
        )
    )


def extract_table_records(
    documents: DataFrame,
    columns: Sequence[str],
    extractor: PageExtractor = tab_separated_table,
    unknown: bool = False,
) -> DataFrame:
    """Union the tables of all pages by header name, keeping the document's metadata columns.

    Empty or missing cells become null. If `unknown` is set, cells outside `columns` are collected in
    `UNKNOWN_FIELDS_COLUMN`.
    """

    def get_cell(name: str) -> Column:
        index = (F.array_position("header", name) - 1).cast("int")
        return F.nullif(F.get("cells", index), F.lit("")).alias(name)

    cells = F.transform("cells", lambda text: F.when(text != "", text))
    extra_columns = (
        [unknown_fields(F.col("header"), cells, columns).alias(UNKNOWN_FIELDS_COLUMN)]
        if unknown
        else []
    )
    return extract_table_rows(documents, extractor).select(
        *documents.drop("pages").columns, *map(get_cell, columns), *extra_columns
    )


def extract_table_cells(
    documents: DataFrame, extractor: PageExtractor = tab_separated_table
) -> DataFrame:
    """Return one row per cell, for tables whose schema is not known in advance.

    Each row has `page_no`, `row_no`, `column_no`, `column_name` (null past the end of the header) and `cell`.
    """
    rows = extract_table_rows(documents, extractor)
    id_columns = [name for name in rows.columns if name not in ("header", "cells")]
    return rows.select(
        *id_columns, "header", F.posexplode("cells").alias("index", "cell")
    ).select(
        *id_columns,
        (F.col("index") + 1).alias("column_no"),
        F.get("header", F.col("index")).alias("column_name"),
        F.nullif("cell", F.lit("")).alias("cell"),
    )
