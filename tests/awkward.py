"""A small registry made up for the tests, in which nearly every row is a special case.

Values come from short lists, so that collisions, ties, boundaries, nulls, shared chips, dangling
links and keys with a third of the rows are all common. All names are invented, and the odd
spellings and the injection attempt are deliberate.
"""

from datetime import date, datetime, timedelta
from random import Random

TODAY = date(2024, 8, 31)
FIXED_TIMESTAMP = datetime(2024, 8, 25)

SITES = [
    *("Clínica Brezal", "CLINICA BREZAL  ", "Cli\u0301nica Brezal", " Clínica Brezal"),
    *("Clínica Tordén", "clinica torden", "Clínica Almizar"),
    *("Clínica Ñandubal", "Clinica Nandubal", "", " ", None, "ñ" * 120),
]
SPECIES = [
    "Felinos",
    "FELINOS ",
    "Felinos",
    " Felinos",
    "Caninos",
    "cáninos",
    "Équidos",
    "",
    "墨",
]
BREEDS = ["Sin definir", "SIN DEFINIR ", "Isleño", "isleno", "Pardo", "", None]
NAMES = [
    *(
        "Ámbrel",
        "A\u0301mbrel",
        "AMBREL ",
        " Ambrel",
        "D'Orlo",
        "Brizko",
        "Brizko' OR '1'='1",
    ),
    *("çurro", "Ñoqui", "Жука", "жука", "%", "", "\u0301a", "a, b", "🐾"),
]
OWNERS = [
    *(
        "Úrbiva Dolmeña",
        "urbiva dolmena ",
        "Urbiva Dolmen",
        "Urbiva Dolmeta",
        "Urbivva Dolmeta",
    ),
    *(
        "Urbiva Dlomena",
        "Talno Kirbe",
        "Talno Kirb",
        "Talno Kir",
        "Talno Kirc",
        "alno Kirbe",
    ),
    *("🐾Talno Kirbe", "Talno  Kirbe", "Zuv", "Zuw", "", " "),
]
SHELTER = "Refugio Inventado"
AGES = [-1, 0, 59, 60, 89, 90, 94, 95, 100, 100, 100, 105, 106, 125, 126, 259, 260]
DAYS_BACK = [-40, -1, 0, 0, 0, 0, 1, 10, 11, 184, 185, 365, 366, 367, 731, 1500]
OPS = [
    *(
        "set_site",
        "set_site",
        "set_notes",
        "set_implanted_on",
        "stamp_notes",
        "rekey_chip",
    ),
    *(
        "rekey_chip",
        "rekey_chip",
        "set_name",
        "set_breed",
        "set_owner",
        "set_born_on",
        "SET_SITE",
    ),
]
TEXTS = [
    *SITES,
    *("x" * length for length in (60, 61, 121, 235, 236, 255, 256)),
    "a\n'b' 🐾",
]


class _RegistryGenerator(Random):
    """Draws the rows of one registry."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.chip_ids = self.sample(range(0, 330), 300)
        self.pet_ids = self.sample(range(1, 2_000), 1_400) + [
            70_000 * n for n in range(1, 21)
        ]
        self.dates = {
            id_: TODAY - timedelta(self.choice(DAYS_BACK)) for id_ in self.chip_ids
        }

    def maybe(self, value, chance: float = 0.9, otherwise=None):
        return value if self.random() < chance else otherwise

    def some_chip(self) -> int | None:
        return self.maybe(
            self.chip_ids[0], 0.3, self.maybe(self.randrange(-2, 350), 0.95)
        )

    def some_time(self) -> datetime:
        return FIXED_TIMESTAMP + timedelta(
            seconds=30 * self.randrange(-200, 200),
            microseconds=self.choice([0, 0, 0, 1, 999_999]),
        )

    def as_feed(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def chip(self, id_: int) -> dict:
        tag = self.choice(
            ["CHIP-LOTE1-", "chip-lóte1-", "CHIP-LOTE10-", " CHIP-LOTE1-", ""]
        )
        return {
            "id": id_,
            "deleted": self.choice([0, 1]),
            "code": self.maybe(f"{tag}{id_}", 0.97, "TWIN"),
            "implanted_on": self.maybe(self.dates[id_]),
            "site": self.choice(SITES),
            "notes": self.choice([None, None, "", "n" * 240, "ok 🐾"]),
        }

    def pet(self, id_: int) -> dict:
        chip_id = self.maybe(self.randrange(0, 345), 0.85)
        born_on = self.dates.get(chip_id, TODAY) - timedelta(self.choice(AGES))
        return {
            "id": id_,
            "deleted": self.choice([0, 1, 2]),
            "name": self.maybe("ambrel", 0.3, self.choice(NAMES)),
            "species": self.choice(SPECIES),
            "breed": self.choice(BREEDS),
            "born_on": self.maybe(born_on),
            "owner": self.maybe(
                SHELTER, 0.4, self.maybe(self.choice(OWNERS), 0.8, f"Sola {id_}")
            ),
            "chip_id": chip_id,
        }

    def intake(self, sound: dict, faults: dict, row_id: int) -> dict:
        row = {
            name: self.maybe(sound[name], 0.96, self.choice(faults[name]))
            for name in sound
        }
        omitted = [
            self.choice([*sound, "deleted", "deleted", "CODE", None]) for _ in range(2)
        ]
        return row | {
            "row_id": row_id,
            "batch_id": self.randrange(200),
            "sent_at": self.some_time(),
            "omitted": omitted[: self.choice([0, 0, 0, 1, 2])],
        }

    def offered_chip(self, row_id: int) -> dict:
        code = self.choice(["NEW-{}", "new-{} ", "NÉW-{}"]).format(self.randrange(260))
        sound = {
            "deleted": 1,
            "code": code,
            "implanted_on": TODAY,
            "site": "s" * 120,
            "notes": "",
        }
        faults = {
            "deleted": [None, 2, -1],
            "code": [
                None,
                "",
                "c" * 25,
                "c" * 25 + " ",
                "twin",
                str(self.choice(self.chip_ids)),
            ],
            "implanted_on": [None, TODAY + timedelta(1)],
            "site": [None, "s" * 121],
            "notes": [None, "🐾" * 255, "n" * 256],
        }
        return self.intake(sound, faults, row_id)

    def offered_pet(self, row_id: int) -> dict:
        sound = {
            "deleted": 2,
            "name": "",
            "species": "s" * 30,
            "breed": "b" * 60,
            "born_on": TODAY,
            "owner": "o" * 120,
            "chip_id": self.maybe(self.choice(self.chip_ids[:60]), 0.6),
        }
        faults = {
            "deleted": [None],
            "name": [None, "n" * 61],
            "species": [None, "s" * 31],
            "breed": [None, "b" * 61],
            "born_on": [None, TODAY + timedelta(1)],
            "owner": [None, "o" * 121],
            "chip_id": [-1, 9_999],
        }
        return self.intake(sound, faults, row_id)

    def change(self, change_id: int) -> dict:
        delete = self.maybe("delete_chip", 0.9, "delete_species")
        return {
            "change_id": change_id,
            "txn_id": self.maybe(1, 0.33, self.maybe(2, 0.3, self.randrange(120))),
            "changed_at": self.some_time(),
            "op": self.maybe(self.choice(OPS), 0.96, delete),
            "chip_id": self.maybe(self.some_chip(), 0.6, self.randrange(325, 345)),
            "pet_id": self.maybe(
                self.maybe(self.choice(self.pet_ids[:80]), 0.95, -5), 0.7
            ),
            "species_id": self.choice([None, 2, 2, 99]),
            "new_text": self.choice(TEXTS),
            "new_date": self.choice(
                [None, TODAY, TODAY + timedelta(1), date(2020, 2, 29)]
            ),
            "new_chip_id": self.maybe(self.randrange(325, 345), 0.5, self.some_chip()),
        }

    def attempt(self, attempt_id: int) -> dict:
        started_at = self.some_time() + timedelta(self.choice([0, 0, 4]))
        return {
            "attempt_id": attempt_id,
            "call_id": self.maybe(1, 0.3, self.randrange(200)),
            "chip_id": self.some_chip(),
            "label": self.maybe(
                self.choice(["", "é", "demo ", "l" * 23, "L" * 50]), 0.98
            ),
            "attempt": self.choice([1, 1, 2, 3, 12]),
            "started_at": started_at,
            "ended_at": started_at
            + timedelta(microseconds=self.randrange(-5, 3_000_000)),
            "error_code": self.choice([None, None, None, 1213, 1205, 1406]),
            "error_message": self.choice([None, "busy", "BEGIN"]),
        }

    def log_row(self, id_: int) -> dict:
        details = [
            "chip=7",
            "chip=007",
            "chip=8",
            "chip=8\n",
            "chip=-1",
            "chip=٣",
            "CHIP=7",
            None,
        ]
        return {
            "id": id_,
            "label": self.choice(["night", "night", "Night", "", None]),
            "attempt": self.choice([1, 1, 3, 4, None]),
            "error_code": self.choice([None, None, 1213, 1205, 1406]),
            "message": self.choice(
                ["BEGIN", "BEGIN", "BEGIN", "begin", "OK", "busy", None]
            ),
            "detail": self.choice([*details, "chip=" + "9" * 18, "chip=" + "1" * 19]),
            "ts": self.some_time(),
        }

    def run(self) -> dict:
        started_at = self.some_time()
        micros = self.choice([-15, -5, 0, 0, 5, 10, 1_005, 86_400_000_001])
        return {
            "measurement_id": self.randrange(4),
            "query_code": self.maybe(
                self.choice(["Q1", "q1"]), 0.8, f"Q{self.randrange(2, 12)}"
            ),
            "variant": self.choice(
                ["BASE", "báse ", "FORCE", "ignore", " BASE", "HINT", "", None]
            ),
            "run": self.choice([1, 2, 3, 1, 2, 3, 4, None]),
            "started_at": started_at,
            "ended_at": self.maybe(started_at + timedelta(microseconds=micros)),
        }

    def link_change(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "requested_at": self.some_time(),
            "pet_id": self.maybe(
                self.pet_ids[0], 0.3, self.maybe(self.choice(self.pet_ids), 0.97)
            ),
            "new_chip_id": self.maybe(self.some_chip(), 0.5),
        }

    def species_rekey(self, request_id: int) -> dict:
        ids = [1, 2, 3, 6, 7, 99]
        return {
            "request_id": request_id,
            "requested_at": self.some_time(),
            "species_id": self.maybe(self.choice(ids)),
            "new_species_id": self.maybe(
                self.choice(ids), 0.8, self.choice([None, -1, 2**32])
            ),
        }


def _make_lookup_rows(names: list[str], **constants) -> list[dict]:
    return [{"id": id_, "name": name, **constants} for id_, name in enumerate(names, 1)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """The rows of every input table."""
    make = _RegistryGenerator(seed)
    breeds = [
        (1, "Sin definir"),
        (99, "Pardo"),
        (2, "Sin definir"),
        (2, "Isleño"),
        (4, "isleno "),
    ]
    return {
        "chips": [make.chip(id_) for id_ in make.chip_ids],
        "pets": [make.pet(id_) for id_ in make.pet_ids],
        "audit_log": [make.log_row(id_) for id_ in make.sample(range(2_000), 500)],
        "chip_intake": make.as_feed([make.offered_chip(id_) for id_ in range(400)]),
        "pet_intake": make.as_feed([make.offered_pet(id_) for id_ in range(300)]),
        "registry_changes": make.as_feed(
            [make.change(id_) for id_ in range(-30, 2_700, 3)]
        ),
        "tag_attempts": make.as_feed([make.attempt(id_) for id_ in range(700)]),
        "run_times": make.as_feed([make.run() for _ in range(400)]),
        "link_changes": make.as_feed(
            [make.link_change(id_) for id_ in range(-9, 6_000, 2)]
        ),
        "species_rekeys": make.as_feed([make.species_rekey(id_) for id_ in range(50)]),
        "sites": _make_lookup_rows(
            ["Clínica Brezal", "clinica brezal ", "Clínica Tordén", "s" * 101]
        ),
        "species": _make_lookup_rows(
            ["Caninos", "Felinos", "Équidos", "FELINOS", "s" * 51]
        ),
        "breeds": [
            {"id": id_, "species_id": species_id, "name": name}
            for id_, (species_id, name) in enumerate([*breeds, (1, "b" * 81)], 1)
        ],
        "name_catalog": [
            *_make_lookup_rows(["Ámbrel", "ambrel", "n" * 41], kind="pet"),
            *_make_lookup_rows(["Ámbrel", "Talno"], kind="owner"),
            *_make_lookup_rows(["Zuv"], kind="PET"),
        ],
    }
