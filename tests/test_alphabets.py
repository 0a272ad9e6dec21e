"""Tests for alphabetical sorting and lossy charset conversion."""

import random

import pytest

from chipledger.plans.reports.listings import alphabetical_register
from chipledger.plans.validation.charsets import (
    charset_conversion_losses,
    find_conversion_losses,
)
from tests.rows import chip, pet
from tests.support import assert_same_rows, create_dataframe, rows_of

# Owners in expected sort order. Each tuple holds equivalent spellings of one owner.
OWNERS = [
    *[
        ("", "  "),
        (" Zoe",),
        ("-Ana",),
        ("+Ana",),
        ("10",),
        ("9",),
        ("Ana", "ÁNA ", "ána"),
    ],
    *[
        ("Ana B",),
        ("Anab",),
        ("Cerro",),
        ("Chapa",),
        ("Cima",),
        ("Llano",),
        ("Loma",),
        ("Nadia",),
    ],
    *[
        ("Ñato", "nato", "N\u0303ATO"),
        ("Nube",),
        ("Oca",),
        ("Zeta",),
        ("Άλφα", "αλφα"),
        ("漢",),
    ],
]
NAMES = [("Ábaco", "abaco "), ("Nilo",), ("Ñoqui",), ("nuez",)]


def test_register_is_sorted_alphabetically(spark, data_of, as_on_a_cluster):
    rng, ranked_pets = random.Random(1), []
    for id_ in range(900):
        # Skew a third of the pets to one owner so that the owner spans several tasks.
        owner_rank, name_rank = (
            rng.randrange(len(OWNERS)) if id_ % 3 else 6
        ), rng.randrange(len(NAMES))
        row = pet(
            id_, owner=rng.choice(OWNERS[owner_rank]), name=rng.choice(NAMES[name_rank])
        )
        ranked_pets.append((owner_rank, name_rank, id_, row))
    register_df = alphabetical_register(
        spark, data_of(pets=[row for *_, row in ranked_pets])
    )
    assert list(map(tuple, register_df.collect())) == [
        (line_no, owner_rank + 1, row["owner"], id_, row["name"], row["species"])
        for line_no, (owner_rank, _, id_, row) in enumerate(sorted(ranked_pets), 1)
    ]


TEXTS = [None, "", "plain?", "Ñandú", "N\u0303", "€ Š ÿ", "🐕\u200d🦺?"]
TEXTS += ["\uffff\U00010000", "\x00\x7f\x80\n"]


@pytest.mark.parametrize(
    "charset", ["ascii", "iso-8859-1", "ISO-8859-15", "cp1252", "koi8-r"]
)
def test_conversion_losses_match_codec_round_trip(spark, charset):
    expected = [
        dict(
            id=id_,
            column_name="text",
            stored_value=text,
            charset=charset,
            converted_value=converted,
        )
        | {"lost": sum(map(str.__ne__, text, converted))}
        for id_, text in enumerate(TEXTS)
        if text
        and (converted := text.encode(charset, "replace").decode(charset)) != text
    ]
    losses_df = find_conversion_losses(
        create_dataframe(spark, "id long, text string", [*enumerate(TEXTS)]), charset
    )
    assert_same_rows(rows_of(losses_df), expected)
    assert find_conversion_losses(
        losses_df.selectExpr("id", "converted_value AS text"), charset
    ).isEmpty()


def test_utf8mb3_loses_only_non_bmp_characters(spark, data_of):
    data_dir = data_of(chips=[chip(1, notes="ñ\uffff🙂?")], pets=[pet(1, name="Ñoqui")])
    [loss] = charset_conversion_losses(
        spark, data_dir, ["utf8mb3", "utf8mb4"]
    ).collect()
    assert tuple(loss) == ("utf8mb3", "chips", 1, "notes", "ñ\uffff🙂?", "ñ\uffff??", 1)


@pytest.mark.parametrize("charset", ["klingon", "shift_jis", "base64"])
def test_rejects_unsupported_charsets(spark, empty_dir, charset):
    with pytest.raises(ValueError, match=charset):
        charset_conversion_losses(spark, empty_dir, [charset])
