"""The order-dependent jobs done the slow and obvious way, one row at a time, to compare with."""

from collections import Counter, defaultdict
from itertools import combinations

from tests.rows import TODAY
from tests.support import INPUT_TABLES, load_rows, once_each, plain_form

LONGEST = dict(code=25, site=120, notes=255, name=60, species=30, breed=60, owner=120)
REQUIRED = {"deleted", "code", "name", "species", "owner"}


def _allowed(column: str, value) -> bool:
    if value is None:
        return column not in REQUIRED
    if column in LONGEST:
        return len(value) <= LONGEST[column]
    return column not in ("born_on", "implanted_on") or value <= TODAY


def _by_id(data_dir: str, name: str) -> dict[int, dict]:
    return {row["id"]: row for row in load_rows(data_dir, name)}


def batch_verdicts(data_dir: str, kind: str) -> list[dict]:
    """Insert the batches of `kind`, "chip" or "pet", in order."""
    stored = _by_id(data_dir, f"{kind}s")
    return _insert(
        data_dir, kind, stored, _by_id(data_dir, "chips"), max(stored, default=0)
    )


def _insert(
    data_dir: str, kind: str, stored: dict, chips: dict, last_id: int
) -> list[dict]:
    links = {None, *chips}

    def key(row: dict):
        return plain_form(row["code"]) if kind == "chip" else row["chip_id"]

    def is_sound(row: dict) -> bool:
        special = (
            row["deleted"] in (0, 1) if kind == "chip" else row["chip_id"] in links
        )
        return special and all(_allowed(column, value) for column, value in row.items())

    batches = defaultdict(list)
    for row in once_each(load_rows(data_dir, f"{kind}_intake"), "row_id"):
        defaults = {
            column: 0 if column == "deleted" else None for column in row["omitted"]
        }
        batches[row["batch_id"]].append(
            {name: defaults.get(name, row[name]) for name in row}
        )

    taken = set(map(key, stored.values()))
    verdicts = []
    for batch_id, rows in sorted(batches.items()):
        keys = [key(row) for row in rows if key(row) is not None]
        accepted = len(set(keys) - taken) == len(keys) and all(map(is_sound, rows))
        if accepted:
            taken.update(keys)
        for row in rows:
            if accepted:
                last_id += 1
                stored[last_id] = row | {"id": last_id}
            verdict = {"accepted": accepted, "id": last_id if accepted else None}
            verdicts.append({"row_id": row["row_id"], "batch_id": batch_id, **verdict})
    return verdicts


def replayed(data_dir: str) -> list[dict]:
    """Apply every change of the feed in order, and list pets and chips afterwards."""
    chips = _by_id(data_dir, "chips")
    pets = _by_id(data_dir, "pets")
    _replay(data_dir, chips, pets)
    hidden = ("pet_deleted", "species", "chip_deleted")
    return [
        {k: v for k, v in row.items() if k not in hidden}
        for row in _listing(chips, pets)
    ]


def _replay(data_dir: str, chips: dict, pets: dict) -> int:
    """Returns the highest id that a chip has had."""
    highest = max(chips, default=0)

    def relink(old: int, new: int | None) -> None:
        for pet in pets.values():
            if pet["chip_id"] == old:
                pet["chip_id"] = new

    for change in once_each(load_rows(data_dir, "registry_changes"), "change_id"):
        op, old, new = change["op"], change["chip_id"], change["new_chip_id"]
        column = op.removeprefix("set_")
        value = change["new_date" if column.endswith("_on") else "new_text"]
        if op in ("set_name", "set_breed", "set_owner", "set_born_on"):
            if change["pet_id"] in pets and _allowed(column, value):
                pets[change["pet_id"]][column] = value
        elif old not in chips:
            continue
        elif op in ("set_site", "set_notes", "set_implanted_on"):
            if column == "implanted_on" or _allowed(column, value):
                chips[old][column] = value
        elif op == "stamp_notes":
            stamp = (
                None
                if value is None
                else f"{value} {change['changed_at']:%Y-%m-%d %H:%M:%S}"
            )
            if _allowed("notes", stamp):
                chips[old]["notes"] = stamp
        elif op == "delete_chip":
            del chips[old]
            relink(old, None)
        elif op == "rekey_chip" and new is not None and new >= 0 and new not in chips:
            chips[new] = chips.pop(old) | {"id": new}
            relink(old, new)
            highest = max(highest, new)
    return highest


def _listing(chips: dict, pets: dict) -> list[dict]:
    def line(pet: dict, chip: dict) -> dict:
        return {
            **{f"pet_{name}": pet.get(name) for name in ("id", "deleted")},
            **{
                name: pet.get(name)
                for name in ("name", "species", "breed", "born_on", "owner")
            },
            **{f"chip_{name}": chip.get(name) for name in ("id", "deleted")},
            **{
                name: chip.get(name)
                for name in ("code", "implanted_on", "site", "notes")
            },
        }

    spare = chips.keys() - {pet["chip_id"] for pet in pets.values()}
    with_pets = [line(pet, chips.get(pet["chip_id"], {})) for pet in pets.values()]
    return with_pets + [line({}, chips[id_]) for id_ in spare]


def granted_links(requests: list[tuple], links: dict, parents) -> dict[int, bool]:
    """Apply the `(request, child, parent)` for known children to `links`, in order."""
    children, verdicts = Counter(links.values()), {}
    for request, child, parent in sorted(requests):
        if child in links:
            is_free = parent in parents and not children[parent]
            verdicts[request] = is_free or parent in (None, links[child])
            if verdicts[request]:
                children[links[child]] -= 1
                children[parent] += 1
                links[child] = parent
    return verdicts


def relinked(data_dir: str) -> list[dict]:
    """Apply every link change in order, and tell what befell each pet."""
    return _relink(data_dir, _by_id(data_dir, "chips"), _by_id(data_dir, "pets"))


def _relink(data_dir: str, chips: dict, pets: dict) -> list[dict]:
    feed = once_each(load_rows(data_dir, "link_changes"), "request_id")
    requests = [(row["request_id"], row["pet_id"], row["new_chip_id"]) for row in feed]
    links = {id_: pet["chip_id"] for id_, pet in pets.items()}
    verdicts = granted_links(requests, links, chips)
    counts = Counter((pet_id, verdicts.get(request)) for request, pet_id, _ in requests)
    rows = []
    for id_, pet in pets.items():
        old, pet["chip_id"] = pet["chip_id"], links[id_]
        row = {
            "id": id_,
            "old_chip_id": old,
            "chip_id": links[id_],
            "changed": old != links[id_],
        }
        rows.append(
            row | {"accepted": counts[id_, True], "refused": counts[id_, False]}
        )
    return rows


def after_all_feeds(data_dir: str) -> list[dict]:
    """All pets and chips once every feed has been taken in."""
    return _listing(*_fed(data_dir))


def _fed(data_dir: str) -> tuple[dict, dict]:
    """Replay the changes, insert chips and pets, change the links and tag the notes."""
    chips = _by_id(data_dir, "chips")
    pets = _by_id(data_dir, "pets")
    _insert(data_dir, "chip", chips, chips, _replay(data_dir, chips, pets))
    _insert(data_dir, "pet", pets, chips, max(pets, default=0))
    _relink(data_dir, chips, pets)
    for attempt in once_each(load_rows(data_dir, "tag_attempts"), "attempt_id"):
        if attempt["error_code"] is None and (chip := chips.get(attempt["chip_id"])):
            tagged = f"[{attempt['label']} T{attempt['attempt']}] {chip['notes'] or ''}"
            if _allowed("notes", notes := None if attempt["label"] is None else tagged):
                chip["notes"] = notes
    return chips, pets


def differences(before: dict, after: dict, columns: list[str]) -> list[dict]:
    """Compare every value of two tables, which are given by id."""
    rows = []
    for id_ in before.keys() | after.keys():
        outcome = (
            "inserted"
            if id_ not in before
            else "changed" if id_ in after else "removed"
        )
        for column in columns:
            values = [table.get(id_, {}).get(column) for table in (before, after)]
            old, new = (None if value is None else str(value) for value in values)
            if old != new:
                found = {"id": id_, "column_name": column, "outcome": outcome}
                rows.append(found | {"old_value": old, "new_value": new})
    return rows


def version_differences(data_dir: str, chip_id: int, site: str) -> list[dict]:
    """What all feeds change, and then what moving one chip does."""
    chips, pets = _fed(data_dir)
    moved = {
        id_: row | {"site": site} if id_ == chip_id else row
        for id_, row in chips.items()
    }
    versions = {
        "chips": [_by_id(data_dir, "chips"), chips, moved],
        "pets": [_by_id(data_dir, "pets"), pets, pets],
    }
    return [
        {"new_version": new, "table_name": name} | row
        for name, states in versions.items()
        for new in (2, 3)
        for row in differences(
            states[new - 2], states[new - 1], INPUT_TABLES[name].value_columns
        )
    ]


def rekeyed_species(data_dir: str) -> list[dict]:
    """Give species their new ids in order, and list both catalogs afterwards."""
    rows = [
        {
            "table_name": name,
            "old_id": row["id"],
            "name": row["name"],
            "species_id": row[column],
        }
        for name, column in (("species", "id"), ("breeds", "species_id"))
        for row in load_rows(data_dir, name)
    ]
    before = [row["species_id"] for row in rows]
    for request in once_each(load_rows(data_dir, "species_rekeys"), "request_id"):
        old, new = request["species_id"], request["new_species_id"]
        held = {row["species_id"] for row in rows if row["table_name"] == "species"}
        if old in held and new is not None and 0 <= new < 2**32 and new not in held:
            rows = [
                row | {"species_id": new} if row["species_id"] == old else row
                for row in rows
            ]
    return [
        row | {"rekeyed": row["species_id"] != was} for row, was in zip(rows, before)
    ]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns one text into the other."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def components(nodes, edges) -> set[frozenset]:
    """The connected components, by merging sets."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, members.values()))


def spelling_clusters(data_dir: str) -> list[dict]:
    """Compare every owner name with every other."""
    owned = defaultdict(list)
    for pet in load_rows(data_dir, "pets"):
        owned[plain_form(pet["owner"])].append(pet["id"])
    long_forms = [form for form in owned if len(form) >= 10]
    links = [pair for pair in combinations(long_forms, 2) if one_edit_apart(*pair)]
    rows = []
    for forms in components(owned, links):
        ids = [id_ for form in forms for id_ in owned[form]]
        cluster = {"cluster_id": min(ids), "forms": len(forms), "pets": len(ids)}
        rows += [{"id": id_, **cluster} for id_ in ids]
    return rows
