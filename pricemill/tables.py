"""Warehouse layers and tables: names, declared schemas and constraints.

Each table is created with its declared schema. The transforms then overwrite it with unrounded doubles and keep
every row, so the constraints are advisory: ``operators.constraints`` validates or enforces them on request.
"""

from dataclasses import dataclass

LAYERS = {
    "raw": "The published files as they were fetched, and the log of their loads",
    "staging": "The panel and its dimensions under standard names",
    "mart": "Inflation figures and rankings, ready for reports",
}

RAW_PANEL = "raw.cpi_data"
RAW_CATEGORIES = "raw.categories"
CURRENT_PANEL = "raw.cpi_current"
LOAD_LOG = "raw.load_metadata"
STAGED_PANEL = "staging.cpi_monthly"
STAGED_CATEGORIES = "staging.categories"
STATES = "staging.states"
STATE_MART = "mart.inflation_by_state"
CATEGORY_MART = "mart.inflation_by_category"
COMPARISON_MART = "mart.state_comparison"

MARTS = (STATE_MART, CATEGORY_MART, COMPARISON_MART)

# Tables whose layout is optimized for lookups, mapped to the columns that identify a time series.
SERIES_COLUMNS = {
    CURRENT_PANEL: ("division", "state"),
    STAGED_PANEL: ("division", "state"),
    STATE_MART: ("state",),
    CATEGORY_MART: ("division",),
}

FIGURE_PRECISION = 10
FIGURE_SCALE = 4
FIGURE_TYPE = f"decimal({FIGURE_PRECISION},{FIGURE_SCALE})"


@dataclass(frozen=True)
class Field:
    """A column definition. ``label`` is the column's alias in constraint names and may be shared between columns."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    label: str | None = None

    @property
    def ddl(self) -> str:
        default_clause = f" DEFAULT {self.default}" if self.default else ""
        comment_clause = (
            f" COMMENT 'At most {self.max_length} characters'"
            if self.max_length
            else ""
        )
        return f"{self.name} {self.type}{default_clause}{comment_clause}"


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is the primary key, and each column in ``unique`` has its own unique constraint."""

    comment: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def supplied_fields(self) -> tuple[Field, ...]:
        """The columns supplied by the input data, excluding those generated by the warehouse."""
        return tuple(field for field in self.fields if field not in (ID, CREATED_AT))


ID = Field("id", "bigint")
CREATED_AT = Field("created_at", "timestamp_ntz", default="localtimestamp()")

_STATE = Field("state", "string", required=True, max_length=100)
_DATE = Field("date", "date", required=True)
_DIVISION = Field("division", "string", required=True, max_length=10)
_CATEGORY_NAME = Field("category_name", "string", max_length=200, label="name")
_INDEX_VALUE = Field("index_value", FIGURE_TYPE, required=True, label="index")
_CHANGE_FIELDS = (Field("mom_change", FIGURE_TYPE), Field("yoy_change", FIGURE_TYPE))
_REGION = Field("region", "string", max_length=50)

TABLE_DEFINITIONS = {
    LOAD_LOG: Table(
        "One row per attempt to load a raw table",
        key=("load_id",),
        fields=(
            Field("load_id", "bigint", required=True),
            Field("table_name", "string", required=True, max_length=100),
            Field("load_timestamp", "timestamp_ntz", default="localtimestamp()"),
            Field("records_loaded", "bigint"),
            Field("load_status", "string", max_length=20, default="'SUCCESS'"),
            Field("error_message", "string"),
            Field("source_file", "string", max_length=255),
        ),
    ),
    STAGED_PANEL: Table(
        "Every raw panel row with the name of its division",
        key=("state", "date", "division"),
        fields=(ID, _STATE, _DATE, _DIVISION, _CATEGORY_NAME, _INDEX_VALUE, CREATED_AT),
    ),
    STAGED_CATEGORIES: Table(
        "The names of the two-digit divisions",
        key=("division",),
        fields=(
            _DIVISION,
            Field("category_name_en", "string", max_length=200, label="name"),
            Field("category_name_bm", "string", max_length=200, label="name"),
            Field("category_level", "bigint"),
        ),
    ),
    STATES: Table(
        "The states and the region that each belongs to",
        key=("state_code",),
        unique=("state_name",),
        fields=(
            Field("state_code", "string", required=True, max_length=10),
            Field("state_name", "string", required=True, max_length=100),
            _REGION,
        ),
    ),
    STATE_MART: Table(
        "Monthly and yearly headline inflation of each state",
        key=("state", "date"),
        fields=(
            ID,
            _STATE,
            _DATE,
            _INDEX_VALUE,
            *_CHANGE_FIELDS,
            Field("inflation_rate", FIGURE_TYPE),
            CREATED_AT,
        ),
    ),
    CATEGORY_MART: Table(
        "The mean index of each division across states, and its changes",
        key=("date", "division"),
        fields=(
            ID,
            _DATE,
            _DIVISION,
            _CATEGORY_NAME,
            Field("avg_index", FIGURE_TYPE, required=True, label="index"),
            *_CHANGE_FIELDS,
            CREATED_AT,
        ),
    ),
    COMPARISON_MART: Table(
        "The states ranked by their price level in the latest month",
        key=("state",),
        fields=(
            _STATE,
            Field("latest_date", "date", required=True, label="date"),
            Field("overall_cpi", FIGURE_TYPE, required=True, label="index"),
            Field("food_cpi", FIGURE_TYPE, label="index"),
            Field("housing_cpi", FIGURE_TYPE, label="index"),
            Field("transport_cpi", FIGURE_TYPE, label="index"),
            Field("rank_overall", "bigint"),
            Field("pct_vs_cheapest", FIGURE_TYPE),
            _REGION,
            CREATED_AT,
        ),
    ),
}


def get_layer(table: str) -> str:
    """Return the layer of a qualified table name, e.g. ``raw`` for ``raw.cpi_data``."""
    return table.partition(".")[0]


def get_short_name(table: str) -> str:
    """Return the unqualified table name, e.g. ``cpi_data`` for ``raw.cpi_data``."""
    return table.partition(".")[2]
