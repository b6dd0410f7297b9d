from examlake.operators import copied_answers as copied
from examlake.plans import catalog as jobs
from tests.helpers import assert_same, duck
from tests.test_marks import mark, store


def test_copied_answers_match_reference_sql(spark, sf01):
    assert_same(jobs.copied_answers(spark, sf01), duck(sf01), copied.COPIED_ANSWERS_SQL)


def test_copied_answers_of_a_small_sitting(spark):
    """Made-up papers as marked options of questions 1, 2, ...; option 1 is right, 0 unanswered."""
    papers = {"a": [2, 2, 2, 1, 1], "b": [2, 2, 2, 1, 3],      # 3 equal mistakes, 4 of 5 alike
              "c": [2, 2, 2, 3, 3],                            # with b 4 of 5 alike, with a 3 of 5
              "d": [2, 2, 1, 1, 1],                            # two equal mistakes only
              "e": [2, 2, 2, 0, 0]}                            # alike in all that both answered
    marks = [mark(who, i, option) for who, paper in papers.items() for i, option in enumerate(paper, 1)]
    marks += [mark("f", i, 2, sitting=2) for i in (1, 2, 3)]   # another sitting
    # g was dealt question 1 twice: it counts once, so there are two equal mistakes.
    marks += [mark("g", i, option, ques=ques, sitting=3) for i, ques, option in ((1, 1, 2), (2, 1, 3), (3, 2, 2))]
    marks += [mark("h", i, option, ques=ques, sitting=3) for i, ques, option in ((1, 1, 2), (2, 1, 3), (3, 2, 2))]
    found = copied.copied_answers(store(spark, marks), store(spark, []))
    assert {tuple(r) for r in found.collect()} == {
        (1, "a", "b", 5, 4, 3), (1, "b", "c", 5, 4, 4), (1, "a", "e", 3, 3, 3), (1, "b", "e", 3, 3, 3), (1, "c", "e", 3, 3, 3)}
    two = copied.copied_answers(store(spark, marks), store(spark, []), min_wrong=2, min_share=1.0)
    assert {tuple(r)[:3] for r in two.collect()} == {(1, "a", "e"), (1, "b", "e"), (1, "c", "e"), (3, "g", "h")}
    assert copied.copied_answers(store(spark, []), store(spark, [])).isEmpty()


def test_only_shared_mistakes_have_places(spark):
    """Made-up papers: a mistake that nobody else of the sitting made cannot be shared."""
    papers = {"a": [2, 2, 2, 3], "b": [2, 2, 2, 4], "c": [3, 3, 2, 5]}
    marks = [mark(who, i, option) for who, paper in papers.items() for i, option in enumerate(paper, 1)]
    marks += [mark("d", i, 3, sitting=2) for i in (1, 2, 3, 4)]          # alone in its sitting
    places = copied._places(copied._papers(store(spark, marks), store(spark, [])))
    assert {r.email: r.places for r in places.collect()} == {"a": [1, 2, 3], "b": [1, 2, 3], "c": [3]}
    assert {tuple(r) for r in copied.copied_answers(store(spark, marks), store(spark, []), min_share=0.7).collect()} == {
        (1, "a", "b", 4, 3, 3)}


def test_papers_hold_each_choice_once(spark):
    """Made-up papers, one mark of each without a question: it counts as alike, not as a question answered."""
    marks = [mark(who, i, option) for who in "ab" for i, option in enumerate([2, 2, 2, 1], 1)]
    marks += [(who, 1, "p", None, 7, 1, 5, *mark(who, 5, 7)[7:]) for who in "ab"]
    papers = copied._papers(store(spark, marks), store(spark, [])).where("email = 'a'").first().asDict()
    assert {name: sorted(papers[name]) for name in papers if name not in copied.CANDIDATE} == {
        "right": ["4:1"], "wrong": ["1:2", "2:2", "3:2", "7"]}
    found = copied.copied_answers(store(spark, marks), store(spark, []))
    assert [tuple(r) for r in found.collect()] == [(1, "a", "b", 4, 5, 4)]
