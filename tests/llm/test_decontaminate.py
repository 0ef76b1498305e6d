from driftwatch.llm.decontaminate import find_leaks

QUESTION = ("A farmer sells 12 baskets of apples to Maria and keeps 30 kg for the winter market, "
            "then Maria gives half of her baskets to Jonas before the snow closes the road.")
OTHER = "Why does the tide rise twice a day although the moon passes overhead only once?"


def leaks(spark, docs, items):
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item string, at int"),
                       spark.createDataFrame(items, "item_id int, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_copies_and_reparameterised_questions_are_found(spark):
    filler = "Nothing in these words has any likeness to what is asked elsewhere, they only fill the page. "
    changed = QUESTION.replace("12", "7").replace("30 kg", "45 pounds").replace("Maria", "Ahmed").replace("Jonas", "Lena")
    mixed = QUESTION.replace("to Maria", "to Ahmed").replace("Maria gives", "Lena gives")
    docs = [
        (1, filler + QUESTION + " " + filler), (2, filler * 3 + changed), (3, filler), (4, None), (5, ""),
        (6, "(" + OTHER.upper() + ")"), (7, mixed), (8, QUESTION[:40]), (9, changed + "\n" + QUESTION),
        (10, "12 30 7 " * 50), (None, QUESTION), (11, "Stop the clock"), (11, "Stop the clock"),
    ]
    items = [(0, QUESTION), (1, OTHER), (2, None), (3, ""), (4, "1 2 3 4"), (5, "stop the clock!"), (0, QUESTION)]
    # in 7 one name stands for two people
    assert leaks(spark, [(k, t, "x", 0) for k, t in docs], items) == [(1, 0), (2, 0), (6, 1), (9, 0), (11, 5)]


def test_word_for_word_copies_that_templates_miss(spark):
    sums = "12 + 7 = 19, 30 - 4 = 26, 5 * 8 = 40, what is 9 * 9?"
    people = "When Maria met Jonas and Lena near Paris, did Ahmed or Peter tell Clara about Rome and Berlin?"
    short = "Rivers carry how much sand?"
    docs = [(1, "Solve this: " + sums + " Then rest."), (2, "so " + people.lower()), (3, people.upper()),
            (4, "They asked, Rivers carry how much sand? Nobody knew."), (5, sums.replace("1", "6").replace("4", "3").replace("9", "2"))]
    items = [(0, sums), (1, people), (2, short)]
    assert leaks(spark, [(k, t, "x", 0) for k, t in docs], items) == [(1, 0), (2, 1), (3, 1), (4, 2)]


def test_empty_tables(spark):
    assert leaks(spark, [], [(0, QUESTION)]) == []
    assert leaks(spark, [(1, QUESTION, "", 0)], []) == []
