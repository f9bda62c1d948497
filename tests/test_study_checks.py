"""Splits by person."""

from strideflow.plans import study_checks


def test_no_person_is_on_both_sides(spark, sf0001):
    rows = study_checks.subject_holdout_split(spark, sf0001, test_share=0.3).collect()
    sides = {(r.subject_id, r.split) for r in rows}
    people = {s for s, _ in sides}
    assert len(sides) == len(people) and len({(r.subject_id, r.window_no) for r in rows}) == len(rows)
    assert sum(split == "test" for _, split in sides) == -(-3 * len(people) // 10)
    assert {r.label for r in rows} <= {1, 6, 7}
