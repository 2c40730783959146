"""Jobs that keep their state in a folder go on from there: a second run adds nothing and loses nothing."""

import pytest

from supportlake.plans import jobs


def test_knowledge_index_goes_on_from_its_newest_version(spark, data_root, scratch):
    first = jobs.sync_kb_index_job(spark, f"{data_root}/sf0.001", scratch)
    again = jobs.sync_kb_index_job(spark, f"{data_root}/sf0.001", scratch)
    assert "version=0000000002" in again.inputFiles()[0]
    assert first.count() == again.count() > 0
    assert first.exceptAll(again).isEmpty()
    assert first.schema["vector"].metadata["encoder"] == again.schema["vector"].metadata["encoder"]


@pytest.mark.parametrize("job", [jobs.ingest_new_csv_files_job, jobs.answer_calls_stream_job,
                                 jobs.ticket_outbox_stream_job, jobs.sync_product_index_stream_job])
def test_streams_go_on_from_their_checkpoint(spark, data_root, scratch, job):
    first = job(spark, f"{data_root}/sf0.001", scratch).count()
    assert job(spark, f"{data_root}/sf0.001", scratch).count() == first > 0
