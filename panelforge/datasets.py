"""Schemas for the three raw datasets: header aliases, column types and validation rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import when

from panelforge.functions import cells
from panelforge.settings import Settings

# Row position in the source (higher is later). Determines which version deduplication keeps.
ORDER = "ord"
RECEIVED_AT = "received_at"
# Ingestion metadata columns. They are passed through but never treated as data.
METADATA_COLUMNS = (ORDER, RECEIVED_AT)

CellParser = Callable[[str], Column]


@dataclass(frozen=True)
class Field:
    """A column definition: canonical name, normalized header aliases and cell parser."""

    name: str
    aliases: tuple[str, ...]
    read: CellParser = cells.to_text


@dataclass(frozen=True)
class Dataset:
    """A raw base ``table`` and its incremental ``feed``, keyed by ``entity`` and ``date``.

    A row is valid if it has both keys and, when the dataset has a ``return_column``, a return
    strictly above ``return_floor`` (if set). With ``has_features``, unknown columns become numeric
    features named by their normalized header; otherwise they stay strings with a trimmed header.
    """

    name: str
    table: str
    feed: str
    entity: str
    fields: tuple[Field, ...]
    return_column: str | None = None
    return_floor: float | None = None
    has_features: bool = False
    missing_tokens: tuple[str, ...] = cells.MISSING_TOKENS

    @property
    def keys(self) -> list[str]:
        return [self.entity, "date"]

    @property
    def required(self) -> list[str]:
        return self.keys + ([self.return_column] if self.return_column else [])

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def aliases(self) -> dict[str, str]:
        """Mapping from normalized header alias to canonical column name."""
        return {alias: field.name for field in self.fields for alias in field.aliases}

    def features(self, columns: Iterable[str]) -> list[str]:
        """Return the resolved ``columns`` that are neither known fields nor metadata."""
        return [
            name
            for name in columns
            if name not in (*self.field_names, *METADATA_COLUMNS)
        ]

    def reader(self, name: str) -> CellParser:
        """Return the cell parser for the resolved column ``name``."""
        fallback = cells.to_number if self.has_features else cells.to_text
        parser = next(
            (field.read for field in self.fields if field.name == name), fallback
        )
        missing = self.missing_tokens
        if parser in cells.TEXT_PARSERS:
            return partial(parser, missing=missing)
        if set(missing) <= set(cells.MISSING_TOKENS):
            return parser
        # Unlike the default tokens, a custom token such as -999 would parse as a valid value.
        return lambda column: when(
            cells.to_text(column, missing).isNotNull(), parser(column)
        )

    def configured(self, settings: Settings) -> Dataset:
        """Return a copy with the parsing options from ``settings`` applied."""
        dataset = replace(self, missing_tokens=settings.missing_tokens)
        if settings.date_formats or settings.time_formats:
            parser = next(field.read for field in self.fields if field.name == "date")
            formats = {"formats": settings.date_formats, "times": settings.time_formats}
            dataset = dataset.reading(
                date=partial(cells.to_custom_date, usual=parser, **formats)
            )
        return (
            dataset.typing(settings.column_types)
            if self.name == STOCKS.name
            else dataset
        )

    def typing(self, types: Mapping[str, str]) -> Dataset:
        """Return a copy that parses string columns, known or unknown, as the given types."""
        if fixed_type_columns := [
            f.name for f in self.fields if f.name in types and f.read != cells.to_text
        ]:
            raise ValueError(f"The types of {fixed_type_columns} are fixed")
        parsers = {
            name: cells.PARSERS_BY_TYPE[dtype]
            for name, dtype in types.items()
            if dtype != "string"
        }
        new_fields = (
            Field(name, (name,)) for name in parsers if name not in self.field_names
        )
        return self.extended(*new_fields).reading(**parsers)

    def extended(self, *fields: Field) -> Dataset:
        """Return a copy with extra fields, so those columns can be renamed and typed."""
        return replace(self, fields=(*self.fields, *fields))

    def reading(self, **parsers: CellParser) -> Dataset:
        """Return a copy with per-field parser overrides, such as ``siccd=cells.to_number``."""
        if unknown_fields := sorted(set(parsers) - set(self.field_names)):
            raise ValueError(f"{self.name} has no fields {unknown_fields}")
        fields = (replace(f, read=parsers.get(f.name, f.read)) for f in self.fields)
        return replace(self, fields=tuple(fields))


# The aliases below are the normalized header names used by data vendors.
STOCKS = Dataset(
    name="stocks",
    table="stock_monthly",
    feed="stock_updates",
    entity="stock_id",
    return_column="stock_return",
    return_floor=-1.0,
    fields=(
        Field("stock_id", ("permno",), cells.to_integer),
        Field("date", ("mthcaldt", "date", "month", "caldt"), cells.to_date),
        Field(
            "stock_return",
            ("mthret", "ret", "return", "monthlyreturn"),
            cells.to_number,
        ),
        Field("mkt_return", ("sprtrn",), cells.to_number),
        Field("price", ("mthprc", "prc", "price"), cells.to_unsigned_number),
        Field("ticker", ("ticker", "tickersymbol")),
        Field("tradingsymbol", ("tradingsymbol",)),
        Field("cusip", ("cusip",)),
        Field("hdr_cusip", ("hdrcusip",)),
        Field("firm_id", ("permco",)),
        Field("siccd", ("siccd",)),
        Field("naics", ("naics",)),
    ),
)

FUNDAMENTALS = Dataset(
    name="fundamentals",
    table="firm_reports",
    feed="firm_updates",
    entity="cusip",
    has_features=True,
    fields=(
        Field("cusip", ("cusip",), cells.to_identifier),
        Field("date", ("datadate", "date", "reportdate"), cells.to_day_first_date),
        Field("ticker", ("tic", "ticker"), cells.to_trimmed_text),
        Field("company_name", ("conm", "companyname"), cells.to_trimmed_text),
        Field("gvkey", ("gvkey",), cells.to_trimmed_text),
    ),
)

FACTORS = Dataset(
    name="factors",
    table="factor_monthly",
    feed="factor_updates",
    entity="factor_name",
    return_column="return",
    fields=(
        Field("factor_name", ("name", "factor", "factorname")),
        Field("date", ("date", "month", "mthcaldt"), cells.to_date),
        Field("return", ("ret", "return", "factorreturn"), cells.to_number),
        Field("n_stocks", ("nstocks", "numberofstocks"), cells.to_number),
    ),
)

DATASETS = (STOCKS, FUNDAMENTALS, FACTORS)
