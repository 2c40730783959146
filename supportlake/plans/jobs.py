"""Jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``{tables_dir}/{name}.parquet`` and returns the result as a DataFrame.
Jobs whose purpose includes writing a table write it below the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.functions.encoder import is_nonzero

from supportlake.operators import (ann, changes, chunking, escalation, evaluation, identities, indexes, intent, kb_sync, lookups, messages,
                                   neighbours, privacy, quality, routing, search, semantic, summaries, tool_choice, tools)
from supportlake.session import new_run_dir
from supportlake.sources import catalog, knowledge_base, landed_csv
from supportlake.storage import read_latest, save_table, write_version
from supportlake.sql import functions as sql_functions
from supportlake.streaming import index_sync, ingest
from supportlake.streaming import messages as message_streams
from supportlake.streaming import tool_calls as call_streams
from supportlake.tables import read_table, stream_glob

# Report date used when a job is run without one: the last day of the data's event range.
DEFAULT_AS_OF = datetime.date(2026, 6, 30)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---- keyed questions -------------------------------------------------------------------------

def order_status_job(spark: SparkSession, base: str) -> DataFrame:
    req = _t(spark, base, "lookup_requests")
    return lookups.order_status(req.where(req.question == "order_status"), _t(spark, base, "shop_orders"))


def customer_profile_job(spark: SparkSession, base: str) -> DataFrame:
    req = _t(spark, base, "lookup_requests")
    return lookups.customer_profile(req.where(req.question == "customer_profile"),
                                    _t(spark, base, "shop_customers"))


def recent_orders_job(spark: SparkSession, base: str) -> DataFrame:
    req = _t(spark, base, "lookup_requests")
    return lookups.recent_orders(req.where(req.question == "recent_orders"), _t(spark, base, "shop_orders"))


def product_stock_job(spark: SparkSession, base: str) -> DataFrame:
    req = _t(spark, base, "lookup_requests")
    return lookups.product_stock(req.where(req.question == "product_stock"),
                                 _t(spark, base, "shop_products"))


def return_eligibility_job(spark: SparkSession, base: str) -> DataFrame:
    req = _t(spark, base, "lookup_requests")
    return lookups.return_eligibility(req.where(req.question == "return_eligibility"),
                                      _t(spark, base, "shop_orders"), _t(spark, base, "shop_products"))


def answer_lookup_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return lookups.answer_lookup_requests(_t(spark, base, "lookup_requests"), _t(spark, base, "shop_orders"),
                                          _t(spark, base, "shop_customers"), _t(spark, base, "shop_products"))


# ---- summaries and reports -------------------------------------------------------------------

def table_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.table_counts(_t(spark, base, "shop_customers"), _t(spark, base, "shop_orders"),
                                  _t(spark, base, "shop_products"))


def orders_by_status_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.orders_by_status(_t(spark, base, "shop_orders"))


def category_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.category_summary(_t(spark, base, "shop_products"))


def orphan_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.orphan_orders(_t(spark, base, "shop_orders"), _t(spark, base, "shop_customers"),
                                   _t(spark, base, "shop_products"))


def duplicate_keys_report_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.duplicate_keys_report(_t(spark, base, "shop_customers"), _t(spark, base, "shop_orders"),
                                           _t(spark, base, "shop_products"), _t(spark, base, "kb_manifest"))


def stock_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.stock_alerts(_t(spark, base, "shop_products"), _t(spark, base, "shop_orders"))


def overdue_deliveries_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return summaries.overdue_deliveries(_t(spark, base, "shop_orders"), as_of)


def return_window_report_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return summaries.return_window_report(_t(spark, base, "shop_orders"), _t(spark, base, "shop_products"),
                                          as_of)


def recent_orders_table_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.recent_orders_table(_t(spark, base, "shop_orders"))


# ---- row checks ------------------------------------------------------------------------------

def _checked(spark: SparkSession, name: str, result: tuple[DataFrame, DataFrame],
             strict: bool) -> DataFrame:
    run = new_run_dir(spark, name)
    _, rejects = quality.write_checked(result[0], result[1], f"{run}/valid", f"{run}/rejects", strict)
    return rejects


def validate_orders_job(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    return _checked(spark, "validate_orders", quality.validate_orders(_t(spark, base, "shop_orders")), strict)


def validate_customers_job(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    return _checked(spark, "validate_customers",
                    quality.validate_customers(_t(spark, base, "shop_customers")), strict)


def validate_products_job(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    return _checked(spark, "validate_products",
                    quality.validate_products(_t(spark, base, "shop_products")), strict)


# ---- landed CSV files ------------------------------------------------------------------------

def _load_csv(spark: SparkSession, base: str, kind: str, strict: bool = False) -> DataFrame:
    accepted, rejects = landed_csv.load_csv(_t(spark, base, "landed_csv"), kind)
    run = new_run_dir(spark, f"load_{kind}_csv")
    quarantined = save_table(rejects, f"{run}/quarantine")
    if strict:
        n = quarantined.count()
        if n:
            raise quality.RejectedRowsError(f"{n} {kind} lines rejected; see {run}/quarantine")
    return save_table(accepted, f"{run}/{kind}")


def load_orders_csv_job(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    return _load_csv(spark, base, "orders", strict)


def load_customers_csv_job(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    return _load_csv(spark, base, "customers", strict)


def load_products_csv_job(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    return _load_csv(spark, base, "products", strict)


def quarantine_csv_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    rejects = landed_csv.quarantine(_t(spark, base, "landed_csv"))
    return save_table(rejects, f"{new_run_dir(spark, 'quarantine_csv_rejects')}/quarantine")


def csv_header_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return landed_csv.header_drift(_t(spark, base, "landed_csv"))


def upsert_orders_from_csv_job(spark: SparkSession, base: str) -> DataFrame:
    merged = landed_csv.upsert(_t(spark, base, "shop_orders"), _t(spark, base, "landed_csv"), "orders",
                               "order_id")
    return save_table(merged, f"{new_run_dir(spark, 'upsert_orders_from_csv')}/shop_orders")


def upsert_customers_from_csv_job(spark: SparkSession, base: str) -> DataFrame:
    merged = landed_csv.upsert(_t(spark, base, "shop_customers"), _t(spark, base, "landed_csv"),
                               "customers", "customer_id")
    return save_table(merged, f"{new_run_dir(spark, 'upsert_customers_from_csv')}/shop_customers")


def merge_csv_schemas_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the landed files into tables that also have the columns only some files brought."""
    run, lines = new_run_dir(spark, "merge_csv_schemas"), _t(spark, base, "landed_csv")
    reports = []
    for kind in landed_csv.KINDS:
        rows, names = landed_csv.merge_schemas(lines, kind)
        rows = save_table(rows, f"{run}/rows/{kind}")
        save_table(landed_csv.with_added_columns(rows, names), f"{run}/{kind}")
        added = F.array(*[F.struct(F.lit(n).alias("name"), F.try_element_at("added", F.lit(n)).alias("value")) for n in names])
        reports.append(rows.select(F.lit(kind).alias("table_name"), "file_path", "line_no",
                                   added.cast("array<struct<name:string,value:string>>").alias("added")))
    return reports[0].union(reports[1]).union(reports[2])


def set_up_shop_tables_job(spark: SparkSession, base: str, database: str = "shop") -> DataFrame:
    """Fill the shop's database from the landed files, replacing what it held, and report its five tables."""
    run, lines = new_run_dir(spark, "set_up_shop_tables"), _t(spark, base, "landed_csv")
    tables = {kind: landed_csv.load_csv(lines, kind)[0].drop("file_path", "line_no") for kind in ("customers", "orders", "products")}
    tables["knowledge_base"] = save_table(documents(spark, base), f"{run}/knowledge_base")
    tables["knowledge_base_chunks"] = chunking.chunk_documents(tables["knowledge_base"]).select(
        "chunk_id", "doc_id", "doc_title", "doc_type", "chunk")
    return catalog.describe_tables(catalog.publish_tables(spark, database, tables))


# ---- knowledge base, chunking, indexes and search ----------------------------------------------

def documents(spark: SparkSession, base: str) -> DataFrame:
    docs, _ = knowledge_base.load_documents(_t(spark, base, "kb_manifest"), _t(spark, base, "kb_files"))
    return docs


def load_kb_documents_job(spark: SparkSession, base: str) -> DataFrame:
    docs, missing = knowledge_base.load_documents(_t(spark, base, "kb_manifest"), _t(spark, base, "kb_files"))
    run = new_run_dir(spark, "load_kb_documents")
    save_table(missing, f"{run}/missing_files")
    return save_table(docs, f"{run}/knowledge_base")


def kb_file_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return knowledge_base.file_audit(_t(spark, base, "kb_manifest"), _t(spark, base, "kb_files"))


def chunk_kb_documents_job(spark: SparkSession, base: str) -> DataFrame:
    chunks = chunking.chunk_documents(documents(spark, base))
    return save_table(chunks, f"{new_run_dir(spark, 'chunk_kb_documents')}/knowledge_base_chunks")


def kb_index(spark: SparkSession, base: str) -> DataFrame:
    return indexes.build_kb_index(chunking.chunk_documents(documents(spark, base)))


def product_index(spark: SparkSession, base: str) -> DataFrame:
    return indexes.build_product_index(_t(spark, base, "shop_products"))


def build_product_index_job(spark: SparkSession, base: str) -> DataFrame:
    return save_table(product_index(spark, base), f"{new_run_dir(spark, 'build_product_index')}/product_index")


def build_kb_index_job(spark: SparkSession, base: str) -> DataFrame:
    return save_table(kb_index(spark, base), f"{new_run_dir(spark, 'build_kb_index')}/kb_index")


PRODUCT_RESULTS = 5
KNOWLEDGE_RESULTS = 3


def search_products_job(spark: SparkSession, base: str) -> DataFrame:
    q = _t(spark, base, "search_queries")
    index = build_product_index_job(spark, base)
    return search.search(q.where(q.target == "products"), index, PRODUCT_RESULTS, "query_id", "query_text",
                         ["product_id"], indexes.PRODUCT_PAYLOAD)


def search_knowledge_job(spark: SparkSession, base: str) -> DataFrame:
    q = _t(spark, base, "search_queries")
    index = build_kb_index_job(spark, base)
    return search.search(q.where(q.target == "knowledge"), index, KNOWLEDGE_RESULTS, "query_id", "query_text",
                         ["doc_id", "position"], ["doc_title", "doc_type", "chunk"])


def search_recall_eval_job(spark: SparkSession, base: str) -> DataFrame:
    """How many of the products judged relevant the product search finds; the means are saved beside it."""
    run, queries = new_run_dir(spark, "search_recall_eval"), evaluation.judged_products(_t(spark, base, "judged_searches"))
    found = search.search(queries, build_product_index_job(spark, base), PRODUCT_RESULTS, "query_id", "query_text", ["product_id"], [])
    recall = save_table(evaluation.product_recall(queries, found), f"{run}/recall")
    save_table(evaluation.mean_recall(recall), f"{run}/mean_recall")
    return recall


def knn_embeddings_job(spark: SparkSession, base: str) -> DataFrame:
    return neighbours.knn(_t(spark, base, "embeddings"))


# ---- change feed -----------------------------------------------------------------------------

def latest_product_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return changes.compact_changes(_t(spark, base, "product_changes"))


def apply_product_changes_job(spark: SparkSession, base: str) -> DataFrame:
    updated = changes.apply_changes(_t(spark, base, "shop_products"), _t(spark, base, "product_changes"))
    return save_table(updated, f"{new_run_dir(spark, 'apply_product_changes')}/shop_products")


def product_snapshot_diff_job(spark: SparkSession, base: str) -> DataFrame:
    return changes.snapshot_diff(_t(spark, base, "shop_products"), _t(spark, base, "product_changes"))


def sync_product_index_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the index over the starting products, then sync it from the whole feed as version 1."""
    root = f"{new_run_dir(spark, 'sync_product_index')}/product_index"
    start = indexes.build_product_index(changes.starting_products(_t(spark, base, "shop_products")))
    v0 = write_version(spark, root, 0, {"index": start, "state": changes.initial_state(start)})
    new_index, new_state = changes.sync_product_index(v0["index"], v0["state"], _t(spark, base, "product_changes"))
    return write_version(spark, root, 1, {"index": new_index, "state": new_state})["index"]


def product_as_ordered_job(spark: SparkSession, base: str) -> DataFrame:
    """Every order with its product as the catalogue showed it that day; the product history is saved."""
    history = save_table(changes.product_history(_t(spark, base, "shop_products"), _t(spark, base, "product_changes")),
                         f"{new_run_dir(spark, 'product_as_ordered')}/product_history")
    return changes.products_as_ordered(_t(spark, base, "shop_orders"), history)


# ---- escalation, routing and tool calls ------------------------------------------------------

def create_tickets_job(spark: SparkSession, base: str) -> DataFrame:
    tickets = escalation.create_tickets(_t(spark, base, "tool_calls"))
    return save_table(tickets, f"{new_run_dir(spark, 'create_tickets')}/tickets")


def flag_escalations_job(spark: SparkSession, base: str) -> DataFrame:
    return escalation.flag_escalations(_t(spark, base, "support_messages"))


def enrich_tickets_job(spark: SparkSession, base: str) -> DataFrame:
    tickets = escalation.create_tickets(_t(spark, base, "tool_calls"))
    enriched = escalation.enrich_tickets(tickets, _t(spark, base, "shop_customers"), _t(spark, base, "shop_orders"),
                                         build_kb_index_job(spark, base))
    return save_table(enriched, f"{new_run_dir(spark, 'enrich_tickets')}/outbox")


def extract_message_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return routing.extract_ids(_t(spark, base, "support_messages"))


def route_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Choose each message's tool calls as people did for the labelled messages.

    The model and its share of right choices on held-out messages are saved beside the calls.
    """
    run, labelled = new_run_dir(spark, "route_messages"), _t(spark, base, "labelled_messages")
    examples = save_table(tool_choice.labelled_sets(labelled), f"{run}/examples")
    model = tool_choice.train_tool_model(examples.where(~tool_choice.held_out()))
    model.scorer.write().save(f"{run}/model")
    save_table(tool_choice.exact_choices(model, examples.where(tool_choice.held_out()), labelled), f"{run}/held_out_choices")
    return save_table(tool_choice.route_with_model(model, _t(spark, base, "support_messages")), f"{run}/calls")


def answer_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Answer every customer message: choose its calls, make them as of the message's time, and write its tickets."""
    run, messages = new_run_dir(spark, "answer_messages"), _t(spark, base, "support_messages")
    calls = route_messages_job(spark, base)
    dated = save_table(calls.join(messages.groupBy("request_id").agg(F.min("ts").alias("called_at")), "request_id"), f"{run}/calls")
    save_table(escalation.create_tickets(dated), f"{run}/tickets")
    return tools.answer_messages(messages, calls, _answers(spark, base, dated, run))


def tool_call_errors_job(spark: SparkSession, base: str) -> DataFrame:
    return tools.tool_call_errors(_t(spark, base, "tool_calls"))


def answer_calls_job(spark: SparkSession, base: str) -> DataFrame:
    return _answers(spark, base, _t(spark, base, "tool_calls"), new_run_dir(spark, "answer_calls"))


def _answers(spark: SparkSession, base: str, calls: DataFrame, run: str) -> DataFrame:
    pidx = save_table(product_index(spark, base), f"{run}/product_index")
    kidx = save_table(kb_index(spark, base), f"{run}/kb_index")
    return tools.answer_calls(calls, _t(spark, base, "shop_orders"),
                              _t(spark, base, "shop_customers"), _t(spark, base, "shop_products"), pidx, kidx)


def request_log_job(spark: SparkSession, base: str) -> DataFrame:
    calls = _t(spark, base, "tool_calls")
    log = tools.request_log(_t(spark, base, "support_messages"), calls, answer_calls_job(spark, base))
    return save_table(log, f"{new_run_dir(spark, 'request_log')}/requests")


# ---- customer messages -----------------------------------------------------------------------

def _deduped_messages(spark: SparkSession, base: str, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    return message_streams.run_dedupe(spark, stream_glob(base, "support_messages"), f"{run}/messages",
                                      f"{run}/checkpoint")


def dedupe_messages_job(spark: SparkSession, base: str) -> DataFrame:
    return _deduped_messages(spark, base, "dedupe_messages")


def messages_per_hour_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "messages_per_hour")
    return message_streams.run_hourly_counts(spark, stream_glob(base, "support_messages"), f"{run}/counts",
                                             f"{run}/checkpoint")


def customer_message_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return messages.sessions(_deduped_messages(spark, base, "customer_message_sessions"))


def escalation_cues_sliding_job(spark: SparkSession, base: str) -> DataFrame:
    return messages.escalation_windows(_t(spark, base, "support_messages"))


def message_language_mix_job(spark: SparkSession, base: str) -> DataFrame:
    return messages.language_mix(_t(spark, base, "support_messages"))


def mask_personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    return privacy.mask_messages(_t(spark, base, "support_messages"))


def common_questions_job(spark: SparkSession, base: str) -> DataFrame:
    return messages.common_questions(_t(spark, base, "support_messages"), build_kb_index_job(spark, base))


def unify_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return identities.unify_customers(_t(spark, base, "shop_customers"), _t(spark, base, "shop_orders"),
                                      new_run_dir(spark, "unify_customers"))


def complaints_by_product_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.complaints_by_product(_t(spark, base, "support_messages"), _t(spark, base, "shop_orders"))


# ---- approximate search ----------------------------------------------------------------------



def train_ann_cells_job(spark: SparkSession, base: str) -> DataFrame:
    kept = neighbours.kept_vectors(_t(spark, base, "embeddings"))
    cells, assignment = ann.train_cells(kept)
    run = new_run_dir(spark, "train_ann_cells")
    save_table(assignment, f"{run}/assignment")
    return save_table(cells, f"{run}/cells")


def ann_embeddings_job(spark: SparkSession, base: str, n_probe: int | None = None) -> DataFrame:
    kept = neighbours.kept_vectors(_t(spark, base, "embeddings"))
    run = new_run_dir(spark, "ann_embeddings")
    kept = save_table(kept, f"{run}/vectors")
    cells, assignment = ann.train_cells(kept)
    cells = save_table(cells, f"{run}/cells")
    assignment = save_table(assignment.withColumnRenamed("vec_id", "neighbor_id"), f"{run}/assignment")
    m = kept.count()
    k = min(neighbours.NEIGHBOURS, m - 1)
    return ann.ann_top_k(kept, kept.withColumnRenamed("vec_id", "neighbor_id"), assignment, cells, k,
                         "vec_id", ["neighbor_id"], n_probe, exclude_self=True)


def ann_search_products_job(spark: SparkSession, base: str, n_probe: int | None = None) -> DataFrame:
    run = new_run_dir(spark, "ann_search_products")
    index = save_table(product_index(spark, base), f"{run}/product_index")
    cands = index.where(is_nonzero(F.col("vector")))
    cells, assignment = ann.train_cells(cands.select("product_id", "vector", "norm"), key="product_id", sparse=True)
    cells = save_table(cells, f"{run}/cells")
    assignment = save_table(assignment, f"{run}/assignment")
    q = _t(spark, base, "search_queries")
    qv = save_table(search.with_vectors(q.where(q.target == "products").select("query_id", "query_text"),
                                        "query_text").where(is_nonzero(F.col("vector"))), f"{run}/query_vectors")
    k = PRODUCT_RESULTS
    best = ann.ann_top_k(qv, cands, assignment, cells, k, "query_id", ["product_id"], n_probe, sparse=True)
    return (best.join(index.select("product_id", *indexes.PRODUCT_PAYLOAD), "product_id", "left")
            .select("query_id", "rank", "product_id", *indexes.PRODUCT_PAYLOAD, "score"))


# ---- intent model ----------------------------------------------------------------------------

def train_intent_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    msgs = _t(spark, base, "support_messages")
    model = intent.train(msgs)
    run = new_run_dir(spark, "train_intent_classifier")
    model.write().save(f"{run}/model")
    preds = save_table(intent.predict(model, msgs), f"{run}/predictions")
    save_table(intent.held_out_accuracy(preds, msgs), f"{run}/held_out_accuracy")
    return preds


# ---- streams and incremental upkeep ----------------------------------------------------------
# Each job goes on from what it finds in ``state``, a folder of its own on shared storage; without one it starts anew.

def ingest_new_csv_files_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    run = state or new_run_dir(spark, "ingest_new_csv_files")
    stream = ingest.line_table_stream(spark, stream_glob(base, "landed_csv"))
    return ingest.run_ingest(stream, f"{run}/tables", f"{run}/checkpoint")


def answer_calls_stream_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    run = state or new_run_dir(spark, "answer_calls_stream")
    built = new_run_dir(spark, "answer_calls_stream")
    pidx = save_table(product_index(spark, base), f"{built}/product_index")
    kidx = save_table(kb_index(spark, base), f"{built}/kb_index")
    return call_streams.run_answers(spark, stream_glob(base, "tool_calls"), f"{run}/answers", f"{run}/checkpoint",
                                    _t(spark, base, "shop_orders"), _t(spark, base, "shop_customers"),
                                    _t(spark, base, "shop_products"), pidx, kidx)


def ticket_outbox_stream_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    run = state or new_run_dir(spark, "ticket_outbox_stream")
    kidx = save_table(kb_index(spark, base), f"{new_run_dir(spark, 'ticket_outbox_stream')}/kb_index")
    return call_streams.run_outbox(spark, stream_glob(base, "tool_calls"), f"{run}/outbox", f"{run}/checkpoint",
                                   _t(spark, base, "shop_customers"), _t(spark, base, "shop_orders"), kidx)


def sync_product_index_stream_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    run = state or new_run_dir(spark, "sync_product_index_stream")
    root = f"{run}/product_index"
    start = indexes.build_product_index(changes.starting_products(_t(spark, base, "shop_products")))
    index_sync.ensure_initial(spark, root, start)
    return index_sync.run_sync(spark, stream_glob(base, "product_changes"), root, f"{run}/checkpoint")


def sync_kb_index_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Write the next version of the knowledge index, made from its newest one (none yet: empty)."""
    root = f"{state or new_run_dir(spark, 'sync_kb_index')}/kb_index"
    latest = read_latest(spark, root, ["index", "docs"])
    if latest is None:
        prev_index, prev_docs = kb_sync.empty_index(spark)
        version = 0
    else:
        version, tables = latest
        prev_index, prev_docs = tables["index"], tables["docs"]
    new_index, new_docs = kb_sync.sync_kb_index(prev_index, prev_docs, documents(spark, base))
    return write_version(spark, root, version + 1, {"index": new_index, "docs": new_docs})["index"]


# ---- SQL functions ---------------------------------------------------------------------------

def sql_tool_functions_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "sql_tool_functions")
    pidx = save_table(product_index(spark, base), f"{run}/product_index")
    kidx = save_table(kb_index(spark, base), f"{run}/kb_index")
    sql_functions.register_views(_t(spark, base, "shop_orders"), _t(spark, base, "shop_customers"),
                                 _t(spark, base, "shop_products"), pidx, kidx)
    sql_functions.register_functions(spark)
    return sql_functions.answer_with_functions(spark, _t(spark, base, "lookup_requests"))


def tool_call_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return tools.tool_call_summary(_t(spark, base, "tool_calls"))


def search_products_in_budget_job(spark: SparkSession, base: str) -> DataFrame:
    """Product search that keeps only products priced within the budget a query states."""
    q = _t(spark, base, "search_queries")
    queries = (q.where(q.target == "products")
               .withColumn("budget_inr", indexes.budget_of(F.col("query_text"))))
    index = build_product_index_job(spark, base)
    found = search.search(queries, index, PRODUCT_RESULTS, "query_id", "query_text", ["product_id"],
                          indexes.PRODUCT_PAYLOAD, cap=("budget_inr", "price_inr"))
    return found.join(queries.select("query_id", "budget_inr"), "query_id", "left") \
        .select("query_id", "budget_inr", "rank", "product_id", *indexes.PRODUCT_PAYLOAD, "score")


def _semantic_vectors(spark: SparkSession, base: str, judged: DataFrame, queries: DataFrame, run: str) -> DataFrame:
    """Vectors of all descriptions, passages and ``queries`` (``item_id, text``), learnt from ``judged`` searches."""
    products = save_table(indexes.product_rows(_t(spark, base, "shop_products")), f"{run}/products")
    passages = save_table(chunking.chunk_documents(documents(spark, base)), f"{run}/passages")
    texts = products.select(F.lit("product").alias("kind"), F.col("product_id").alias("item_id"), F.col("description").alias("text")).union(
        passages.select(F.lit("passage"), F.concat("doc_id", F.lit("#"), "position"), "chunk"))
    model = semantic.learn_translations(semantic.relevant_pairs(judged, products, passages), texts, f"{run}/model")
    return save_table(semantic.embed_all(texts, queries.select(F.lit("query").alias("kind"), "item_id", "text"), model), f"{run}/vectors")


def _closest_products(vectors: DataFrame) -> DataFrame:
    known = vectors.where("norm > 0")
    return search.top_k(known.where("kind = 'query'").select(F.col("item_id").alias("query_id"), "vector", "norm"),
                        known.where("kind = 'product'").select(F.col("item_id").alias("product_id"), "vector", "norm"),
                        PRODUCT_RESULTS, "query_id", ["product_id"], sparse=True, full_cands=True)


def semantic_embed_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Vectors by meaning for products, passages and searches; the model is saved with them."""
    queries = _t(spark, base, "search_queries").select(F.col("query_id").alias("item_id"), F.col("query_text").alias("text"))
    return _semantic_vectors(spark, base, _t(spark, base, "judged_searches"), queries, new_run_dir(spark, "semantic_embed_text"))


def semantic_search_products_job(spark: SparkSession, base: str) -> DataFrame:
    """The five products closest in meaning to each product search, also where they share no word."""
    queries = _t(spark, base, "search_queries").where("target = 'products'").select(
        F.col("query_id").alias("item_id"), F.col("query_text").alias("text"))
    vectors = _semantic_vectors(spark, base, _t(spark, base, "judged_searches"), queries, new_run_dir(spark, "semantic_search_products"))
    rows = indexes.product_rows(_t(spark, base, "shop_products")).select("product_id", *indexes.PRODUCT_PAYLOAD)
    return (_closest_products(vectors).join(rows, "product_id", "left")
            .select("query_id", "rank", "product_id", *indexes.PRODUCT_PAYLOAD, "score"))


def semantic_recall_eval_job(spark: SparkSession, base: str) -> DataFrame:
    """How many relevant products the search by meaning finds for judged searches that it has not learnt from."""
    judged, held_out = _t(spark, base, "judged_searches"), F.substring(F.sha2("query_id", 256), 1, 1).isin("0", "1", "2")
    asked = evaluation.judged_products(judged.where(held_out))
    vectors = _semantic_vectors(spark, base, judged.where(~held_out), asked.select(
        F.col("query_id").alias("item_id"), F.col("query_text").alias("text")), new_run_dir(spark, "semantic_recall_eval"))
    return evaluation.product_recall(asked, _closest_products(vectors))
