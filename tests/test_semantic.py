"""Search by meaning: learnt from judged searches, better than matching words. Small texts are made up for the test."""

from pyspark.sql import functions as F
from supportlake.plans import jobs


def test_held_out_searches_find_more_than_by_word(spark, data_root):
    folder = f"{data_root}/sf0.01"
    by_meaning = jobs.semantic_recall_eval_job(spark, folder).where("k = 5").cache()
    by_word = jobs.search_recall_eval_job(spark, folder).join(by_meaning.select("query_id", "k"), ["query_id", "k"])
    meaning, word = (r.agg(F.avg("recall")).first()[0] for r in (by_meaning, by_word))
    assert by_meaning.count() == by_word.count() > 100 and meaning > 0.8 > 2 * word
