"""Fair scores against a dense Newton solution of the same likelihood."""

import numpy as np
import pytest

from examlake.operators import fair_scores as fair_scores_module
from examlake.operators.fair_scores import fair_scores, fit_difficulties, papers_of, solved
from examlake.operators.question_marks import every_mark
from tests.test_marks import mark, store


def dense_fit(rows):
    """Abilities and difficulties by full Newton steps; rows are (candidate, question, right)."""
    people, questions = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    n, x = len(people), np.zeros(len(people) + len(questions))
    for _ in range(50):
        slope, curve = -x.copy(), np.eye(len(x))
        for person, question, right in rows:
            i, j = people.index(person), n + questions.index(question)
            p = 1 / (1 + np.exp(x[j] - x[i]))
            slope[i], slope[j] = slope[i] + right - p, slope[j] - right + p
            curve[np.ix_([i, j], [i, j])] += p * (1 - p) * np.array([[1, -1], [-1, 1]])
        x += np.linalg.solve(curve, slope)
    return dict(zip(people, x)), dict(zip(questions, x[n:]))


def test_fair_scores_equal_the_dense_solution(spark):
    """Made-up marks: shared and separate questions, all right, all wrong, null and repeated ones."""
    draw = np.random.default_rng(5)
    rows, marks = [], []
    for person in range(12):
        sitting = 1 + person % 2
        for index, question in enumerate(draw.choice(9, 5, replace=False) + 3 * sitting, 1):
            right = int(person == 0 or (person != 1 and draw.random() < 0.5))
            rows.append(((sitting, f"c{person}"), int(question), right))
            marks.append(mark(f"c{person}", index, 1 if right else (None if index == 1 else 2), ques=int(question), sitting=sitting))
    got = fair_scores(store(spark, marks[::2]), store(spark, marks + marks[:7])).collect()
    ability, difficulty = dense_fit(rows)
    assert len(got) == 12
    for r in got:
        key = (r.sitting_id, r.email)
        bank = {q for (sitting, _), q, _ in rows if sitting == r.sitting_id}
        own = [right for person, _, right in rows if person == key]
        assert (r.questions, r.percentage) == (5, 100 * sum(own) / 5)
        assert r.fair_percentage == pytest.approx(
            100 * np.mean([1 / (1 + np.exp(difficulty[q] - ability[key])) for q in bank]), abs=1e-5)


def test_no_marks_give_no_scores(spark):
    assert fair_scores(store(spark, []), store(spark, [])).count() == 0


def test_papers_stay_in_place_while_abilities_are_solved(spark, capsys):
    """Made-up marks; each step of the fit solves all papers once, so moving them would repeat with every step."""
    marks = store(spark, [mark(f"c{i}", j, 1 + (i * j) % 2, ques=1 + (i + j) % 7) for i in range(6) for j in range(1, 5)])
    papers = papers_of(every_mark(marks, store(spark, []))).checkpoint()
    solved(papers, fit_difficulties(papers), per_question=True).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan and "Sort" not in plan


def test_many_difficulties_are_joined_with_the_same_result(spark, monkeypatch):
    """Made-up marks of two sittings."""
    marks = store(spark, [mark(f"c{i}", j, 1 + (i * j) % 2, ques=1 + (i + j) % 7, sitting=1 + i % 2) for i in range(6) for j in range(1, 5)])
    want = sorted(map(tuple, fair_scores(marks, marks).collect()))
    monkeypatch.setattr(fair_scores_module, "FEW", 3)
    got = sorted(map(tuple, fair_scores(marks, marks).collect()))
    assert [row[:4] for row in got] == [row[:4] for row in want]
    assert [row[4] for row in got] == pytest.approx([row[4] for row in want], abs=1e-6)
