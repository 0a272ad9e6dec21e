"""Registry table definitions: schemas, defaults, keys and validation rules."""

from pyspark.sql import types

from chipledger.operators.rules import (
    flag,
    max_length,
    not_future,
    not_null,
    one_of,
    unsigned,
)
from chipledger.sources.arrangement import TableLayout
from chipledger.sources.tables import ForeignKey, Table, columns

BOOLEAN = types.BooleanType()
TINYINT = types.ByteType()
INT = types.IntegerType()
BIGINT = types.LongType()
STRING = types.StringType()
DATE = types.DateType()
TIMESTAMP = types.TimestampNTZType()
VIOLATIONS_TYPE = types.ArrayType(
    columns(rule=STRING, column_name=STRING, bad_value=STRING)
)

MAX_NOTES_LENGTH = 255
MAX_SPECIES_ID = 2**32 - 1
# Benchmark variants of a report query: default plan, indexes forced, or indexes ignored.
VARIANTS = ("BASE", "FORCE", "IGNORE")

# Stored tables

CHIPS = Table(
    "chips",
    columns(
        id=BIGINT,
        deleted=TINYINT,
        code=STRING,
        implanted_on=DATE,
        site=STRING,
        notes=STRING,
    ),
    rules=(
        not_null("deleted"),
        not_null("code"),
        max_length("code", 25),
        max_length("site", 120),
        max_length("notes", MAX_NOTES_LENGTH),
        flag("deleted"),
        not_future("implanted_on", on_update=False),
    ),
    defaults={"deleted": 0},
    unique="code",
    updatable=("implanted_on", "site", "notes"),
    arrangement=TableLayout(
        "id", text="code", order=("plain_code",), sought="plain_code"
    ),
)

PETS = Table(
    "pets",
    columns(
        id=BIGINT,
        deleted=TINYINT,
        name=STRING,
        species=STRING,
        breed=STRING,
        born_on=DATE,
        owner=STRING,
        chip_id=BIGINT,
    ),
    rules=(
        not_null("deleted"),
        not_null("name"),
        not_null("species"),
        not_null("owner"),
        max_length("name", 60),
        max_length("species", 30),
        max_length("breed", 60),
        max_length("owner", 120),
        unsigned("chip_id"),
        not_future("born_on"),
    ),
    defaults={"deleted": 0},
    unique="chip_id",
    link=ForeignKey("chip_id", CHIPS),
    updatable=("name", "breed", "born_on", "owner"),
    arrangement=TableLayout(
        "chip_id", text="name", order=("chip_id", "id"), sought="id"
    ),
)

AUDIT_LOG = Table(
    "audit_log",
    columns(
        id=BIGINT,
        label=STRING,
        attempt=INT,
        error_code=INT,
        message=STRING,
        detail=STRING,
        ts=TIMESTAMP,
    ),
)

# Lookup tables


def _define_lookup_table(name: str, max_name_length: int) -> Table:
    rules = (not_null("name"), max_length("name", max_name_length))
    return Table(name, columns(id=BIGINT, name=STRING), rules, unique="name")


SITES = _define_lookup_table("sites", 100)
SPECIES = _define_lookup_table("species", 50)
PET_NAMES = _define_lookup_table("pet_names", 40)
OWNER_NAMES = _define_lookup_table("owner_names", 40)

BREEDS = Table(
    "breeds",
    columns(id=BIGINT, species_id=BIGINT, name=STRING),
    rules=(not_null("name"), not_null("species_id"), max_length("name", 80)),
    link=ForeignKey("species_id", SPECIES),
)

# Pet and owner names arrive in a single table, distinguished by `kind`.
NAME_CATALOG = Table("name_catalog", columns(id=BIGINT, kind=STRING, name=STRING))

# Feeds: unvalidated, unordered rows. Rows with the same value in the first column are duplicates,
# except in `run_times`.


def _intake(name: str, table: Table) -> Table:
    """Define the batch insert feed for `table`; `omitted` lists the columns an insert left out."""
    value_types = {
        column: table.schema[column].dataType for column in table.value_columns
    }
    metadata_types = {"row_id": BIGINT, "batch_id": BIGINT, "sent_at": TIMESTAMP}
    return Table(
        name, columns(**metadata_types, **value_types, omitted=types.ArrayType(STRING))
    )


CHIP_INTAKE = _intake("chip_intake", CHIPS)
PET_INTAKE = _intake("pet_intake", PETS)

REGISTRY_CHANGES = Table(
    "registry_changes",
    columns(
        change_id=BIGINT,
        txn_id=BIGINT,
        changed_at=TIMESTAMP,
        op=STRING,
        chip_id=BIGINT,
        pet_id=BIGINT,
        species_id=BIGINT,
        new_text=STRING,
        new_date=DATE,
        new_chip_id=BIGINT,
    ),
)

LINK_CHANGES = Table(
    "link_changes",
    columns(
        request_id=BIGINT, requested_at=TIMESTAMP, pet_id=BIGINT, new_chip_id=BIGINT
    ),
)

SPECIES_REKEYS = Table(
    "species_rekeys",
    columns(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        species_id=BIGINT,
        new_species_id=BIGINT,
    ),
)

TAG_ATTEMPTS = Table(
    "tag_attempts",
    columns(
        attempt_id=BIGINT,
        call_id=BIGINT,
        chip_id=BIGINT,
        label=STRING,
        attempt=INT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        error_code=INT,
        error_message=STRING,
    ),
)

RUN_TIMES = Table(
    "run_times",
    columns(
        measurement_id=BIGINT,
        query_code=STRING,
        variant=STRING,
        run=TINYINT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
    ),
    rules=(not_null("variant"), one_of("variant", VARIANTS)),
)
