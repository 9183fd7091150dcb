"""Exam slots against the rules a timetable has to keep."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from coursetrail.plans.timetable import exam_slots


@pytest.mark.parametrize("courses_at_once", [1_000, 12])
def test_no_student_has_two_exams_at_once(spark, courses_at_once):
    rng = random.Random(3)
    rows = [(c, u) for u in range(80) for c in rng.sample(range(1, 31), rng.randint(1, 4))]
    rows += [(c, 500) for c in range(1, 13)]  # one student of many courses
    rows += [(40, 900), (40, 901), rows[0]]  # a course without conflicts, and a repeated row
    taking = {}
    for c, u in rows:
        taking.setdefault(c, set()).add(u)
    near = {c: set() for c in taking}
    for a, b in combinations(taking, 2):
        if taking[a] & taking[b]:
            near[a].add(b)
            near[b].add(a)

    found = {r.course_id: r for r in exam_slots(spark.createDataFrame(rows, "course_id int, user_id int"), courses_at_once).collect()}
    assert {c: (r.students, r.conflicts) for c, r in found.items()} == {c: (len(taking[c]), len(near[c])) for c in taking}
    for c, r in found.items():
        around = {found[n].slot for n in near[c]}
        assert r.slot not in around and set(range(1, r.slot)) <= around
    assert found[40].slot == 1 and len({found[c].slot for c in range(1, 13)}) == 12


def test_no_students_no_exams(spark):
    assert exam_slots(spark.createDataFrame([], "course_id int, user_id int")).count() == 0
