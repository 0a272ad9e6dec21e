"""Test row factories with valid defaults, so each test overrides only the relevant values."""

from datetime import date, datetime, timedelta

TODAY = date(2024, 8, 31)
NOON = datetime(2024, 8, 20, 12)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


def chip(id_: int, **values) -> dict:
    return {
        "id": id_,
        "deleted": 0,
        "code": f"CHIP-OLD-{id_}",
        "implanted_on": TODAY,
    } | values


def pet(id_: int, **values) -> dict:
    defaults = {"name": "Zuv", "species": "Felinos", "born_on": days_ago(400)}
    return {
        "id": id_,
        "deleted": 0,
        **defaults,
        "owner": f"Owner {id_}",
        "chip_id": id_,
    } | values


def _intake_metadata(row_id: int, batch_id: int) -> dict:
    return {"row_id": row_id, "batch_id": batch_id, "sent_at": NOON, "omitted": []}


def offered_chip(row_id: int, batch_id: int, code: str | None, **values) -> dict:
    return chip(0, code=code) | _intake_metadata(row_id, batch_id) | values


def offered_pet(row_id: int, batch_id: int, chip_id: int | None, **values) -> dict:
    return pet(0, chip_id=chip_id) | _intake_metadata(row_id, batch_id) | values


def change(change_id: int, op: str, **values) -> dict:
    return {
        "change_id": change_id,
        "txn_id": change_id,
        "changed_at": NOON,
        "op": op,
    } | values


def rekey_change(change_id: int, old_chip_id: int, new_chip_id: int | None) -> dict:
    return change(change_id, "rekey_chip", chip_id=old_chip_id, new_chip_id=new_chip_id)


def link(request_id: int, pet_id: int | None, chip_id: int | None) -> dict:
    return dict(
        request_id=request_id, requested_at=NOON, pet_id=pet_id, new_chip_id=chip_id
    )


def attempt(attempt_id: int, offset_seconds: float = 0, **values) -> dict:
    timestamp = NOON + timedelta(seconds=offset_seconds)
    defaults = {"call_id": attempt_id, "chip_id": 1, "label": "demo", "attempt": 1}
    return {
        "attempt_id": attempt_id,
        **defaults,
        "started_at": timestamp,
        "ended_at": timestamp,
    } | values


def make_catalogs(
    sites: int = 4, breeds: tuple[int, ...] = (7, 7, 5, 4, 5, 7, 6)
) -> dict[str, list]:
    """Build catalog tables of the standard sizes, with the given number of breeds per species."""

    def make_rows(prefix: str, count: int, **constants) -> list[dict]:
        return [
            {"id": n, "name": f"{prefix}{n}", **constants} for n in range(1, count + 1)
        ]

    species_ids = [id_ for id_, count in enumerate(breeds, 1) for _ in range(count)]
    return {
        "sites": make_rows("site", sites),
        "species": make_rows("species", len(breeds)),
        "breeds": [
            breed | {"species_id": id_}
            for breed, id_ in zip(make_rows("breed", sum(breeds)), species_ids)
        ],
        "name_catalog": make_rows("pet", 130, kind="pet")
        + make_rows("owner", 100, kind="owner"),
    }
