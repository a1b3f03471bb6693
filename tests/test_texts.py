"""Tests for parsing times, positions and labels from free text. Edge-case inputs are synthetic."""

from __future__ import annotations

from lapledger import results
from lapledger.qualifying import qualifying_seconds
from tests.archives import race
from tests.comparing import collect_sorted_rows


def collect_ordered_values(df, key, column):
    return [value for _, value in collect_sorted_rows(df, key, column)]


def test_parses_qualifying_times_to_seconds(spark, archive_of):
    cases = {
        "1:23.456": 83.456,
        "59.999": 59.999,
        "1:23.4": 83.004,
        "0:01.2500": 3.5,
        " \t1:23.456\xa0\n": 83.456,
        "99999999999999999999:00.000": 6e21,
        "1:23": None,
        "1:02:03.456": None,
        "1:23,456": None,
        "x1.5": None,
        "1:23.456\nnote": None,
        "١.٥": None,
        "": None,
        None: None,
    }
    times_df = qualifying_seconds(
        spark, archive_of(qualifying=[{"q1": text} for text in cases])
    )

    assert collect_ordered_values(times_df, "qualify_id", "q1s") == list(cases.values())


def test_only_ascii_digit_positions_are_classified(spark, archive_of):
    numeric_texts = ["3", "03", "9" * 30]
    non_numeric_texts = [" 3", "3\n", "-1", "3.0", "R", "٣", "", None]
    data_dir = archive_of(
        results=[{"position_text": text} for text in numeric_texts + non_numeric_texts]
    )

    classified = collect_ordered_values(
        results.result_entries(spark, data_dir), "result_id", "classified"
    )

    assert classified == [True] * len(numeric_texts) + [False] * len(non_numeric_texts)


def test_short_name_is_last_word_of_driver_name(spark, archive_of):
    cases = {
        "van Orl": "Orl",
        "Orl, Jr.": "Jr.",
        "de\xa0Orl  ": "Orl",
        "Orl\n": "Orl",
        " \xa0": None,
    }
    drivers = [
        {"driver_id": n, "forename": "", "surname": text}
        for n, text in enumerate(cases)
    ]

    names_df = results.driver_names(spark, archive_of(drivers=drivers))

    assert collect_ordered_values(names_df, "driver_id", "last") == list(cases.values())


def test_race_labels_strip_grand_prix_suffix_in_single_pass(spark, archive_of):
    cases = {
        "Orl Grand Prix Grand Prix": "Orl",
        "Grand Prix of Orl": "Grand Prix of Orl",
        "Orl grand prix": "Orl grand prix",
        "Orl Grand Grand Prix Prix": "Orl Grand Prix",
    }
    data_dir = archive_of(races=[race(n, name=name) for n, name in enumerate(cases)])

    assert collect_ordered_values(
        results.race_labels(spark, data_dir), "round", "race"
    ) == list(cases.values())
