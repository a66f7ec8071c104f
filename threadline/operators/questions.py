"""Question answering over a table of free-text ERP questions.

Each question is routed to an intent by keyword rules, an order id is pulled
from questions about one order, and the supporting rows are attached.  Each
intent's result is computed once for the whole question table and reduced to
a row count and at most five sample rows *before* it meets the questions:
three intents give one global row each (broadcast, exactly three rows), and
order lookups give one row per requested order id.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions import text
from threadline.storage import stage_together

REORDER_STATUS = "REORDER_STATUS"
PURCHASE_ORDERS = "PURCHASE_ORDERS"
PO_EXPLANATION = "PO_EXPLANATION"
SUPPLIERS = "SUPPLIERS"
UNKNOWN = "UNKNOWN"

# Keyword rules, tried in order; the first rule with a matching keyword wins.
REORDER_KEYWORDS = ("low stock", "reorder")
ORDER_KEYWORDS = ("purchase order", "po")
SUPPLIER_KEYWORDS = ("supplier",)

SAMPLE_SIZE = 5
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _any(lowered: Column, words: tuple[str, ...], whole_words: bool) -> Column:
    tests = [text.contains_word(lowered, w) if whole_words else lowered.contains(w) for w in words]
    out = tests[0]
    for test in tests[1:]:
        out = out | test
    return out


def intent_of(question: Column, whole_words: bool = False) -> Column:
    """Intent of one question by the keyword rules; NULL or empty text is UNKNOWN."""
    lowered = F.lower(question)
    return (
        F.when(question.isNull(), F.lit(UNKNOWN))
        .when(_any(lowered, REORDER_KEYWORDS, whole_words), F.lit(REORDER_STATUS))
        .when(
            _any(lowered, ORDER_KEYWORDS, whole_words),
            F.when(text.has_decimal_digit(question), F.lit(PO_EXPLANATION)).otherwise(
                F.lit(PURCHASE_ORDERS)
            ),
        )
        .when(_any(lowered, SUPPLIER_KEYWORDS, whole_words), F.lit(SUPPLIERS))
        .otherwise(F.lit(UNKNOWN))
    )


def classify_questions(questions: DataFrame, whole_words: bool = False) -> DataFrame:
    """question_id, question, intent; keywords match inside words unless ``whole_words``."""
    return questions.select(
        "question_id", "question", intent_of(F.col("question"), whole_words).alias("intent")
    )


def extract_order_ids(classified: DataFrame, first_number: bool = False) -> DataFrame:
    """question_id, intent, po_id; po_id is set only for PO_EXPLANATION questions.

    By default every decimal digit of the question (any script) is joined into
    one number; ``first_number`` takes the first run of digits instead.  Numbers
    above the BIGINT range give NULL.
    """
    return _with_ids(classified, first_number).select("question_id", "intent", "po_id")


def _json_row(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def global_answer(intent: str, result: DataFrame, order: list[Column]) -> DataFrame:
    """One row (intent, result_rows, sample) for a result shared by all questions.

    The sample is a top-5 (``TakeOrderedAndProject``); the count is a global
    aggregate; the two single-row frames are combined by union and aggregate.
    """
    top = result.orderBy(*order).limit(SAMPLE_SIZE)
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), _json_row(result).alias("json")
    )
    samples = ranked.agg(F.sort_array(F.collect_list(F.struct("rank", "json"))).alias("entries"))
    counts = result.agg(F.count(F.lit(1)).alias("result_rows"))
    entry_type = "array<struct<rank:int,json:string>>"
    combined = counts.select("result_rows", F.lit(None).cast(entry_type).alias("entries")).unionByName(
        samples.select(F.lit(None).cast("long").alias("result_rows"), "entries")
    )
    return combined.agg(
        F.max("result_rows").alias("result_rows"),
        F.first("entries", ignorenulls=True).alias("entries"),
    ).select(
        F.lit(intent).alias("intent"),
        "result_rows",
        F.transform(F.coalesce("entries", F.array()), lambda e: e["json"]).alias("sample"),
    )


def order_answers(
    detail: DataFrame, requested: DataFrame | None, order: list[Column]
) -> DataFrame:
    """One row (po_id, result_rows, sample) per requested order id that has detail rows.

    ``detail`` is semi-joined to the requested ids first, so only asked-about
    orders are read; ``requested=None`` answers every order.  The row count is a
    partial aggregate and the sample a ranking filter that Spark cuts to five
    rows per order before the exchange (``WindowGroupLimit``), so even an order
    with a huge share of the lines is never gathered in one task.  Only the rows
    that are left become JSON.
    """
    asked = (
        detail
        if requested is None
        else detail.join(requested.select("po_id").distinct(), "po_id", "left_semi")
    )
    counts = asked.groupBy("po_id").agg(F.count(F.lit(1)).alias("result_rows"))
    rank = F.row_number().over(Window.partitionBy("po_id").orderBy(*order))
    top = (
        asked.withColumn("rank", rank)
        .where(F.col("rank") <= SAMPLE_SIZE)
        .select("po_id", "rank", _json_row(detail).alias("json"))
        .groupBy("po_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "json"))).alias("entries"))
    )
    return counts.join(top, "po_id").select(
        "po_id", "result_rows", F.transform("entries", lambda e: e["json"]).alias("sample")
    )


def reorder_status_order() -> list[Column]:
    cols = ["product_id", "product_name", "current_stock", "predicted_demand", "reorder_quantity"]
    return [F.col("recommendation_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in cols
    ]


def order_detail_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("product_name", "order_quantity", "po_status")]


def shared_answers(
    reorder_status: DataFrame, recent_orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """The three intents whose result is the same for every question: exactly three rows."""
    return (
        global_answer(REORDER_STATUS, reorder_status, reorder_status_order())
        .unionByName(
            global_answer(PURCHASE_ORDERS, recent_orders, [F.col("rank").asc_nulls_last()])
        )
        .unionByName(global_answer(SUPPLIERS, suppliers, [F.col("supplier_id").asc_nulls_last()]))
    )


def attach_answers(with_ids: DataFrame, shared: DataFrame, per_order: DataFrame) -> DataFrame:
    """Joins routed questions with the reduced results and derives outcome and sample.

    ``with_ids`` needs question_id, intent and po_id, and may carry the
    question text (kept in the output when present; drop it beforehand when
    it is not needed, so it does not travel through the joins).  ``shared``
    is the three-row output of ``shared_answers`` and ``per_order`` the
    output of ``order_answers``.  Questions without an order id, often most of
    them, stay out of the join with ``per_order``, where they would all meet in
    one task.
    """
    g = shared.withColumnsRenamed({"result_rows": "g_rows", "sample": "g_sample"})
    p = per_order.withColumnsRenamed({"result_rows": "p_rows", "sample": "p_sample"})
    # ``shared`` has exactly one row per shared intent (three rows).
    joined = (
        with_ids.where(F.col("po_id").isNotNull())
        .join(p, "po_id", "left")
        .unionByName(with_ids.where(F.col("po_id").isNull()), allowMissingColumns=True)
        .join(F.broadcast(g), "intent", "left")
    )
    intent = F.col("intent")
    rows = (
        F.when(intent == UNKNOWN, F.lit(0))
        .when(intent == PO_EXPLANATION, F.coalesce("p_rows", F.lit(0)))
        .otherwise(F.coalesce("g_rows", F.lit(0)))
        .cast("long")
    )
    outcome = (
        F.when(intent == UNKNOWN, F.lit("unsupported"))
        .when(rows == 0, F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )
    sample = F.when(outcome != "ok", F.array().cast("array<string>")).otherwise(
        F.when(intent == PO_EXPLANATION, F.col("p_sample")).otherwise(F.col("g_sample"))
    )
    text = ["question"] if "question" in with_ids.columns else []
    return joined.select(
        "question_id",
        *text,
        "intent",
        "po_id",
        outcome.alias("outcome"),
        rows.alias("result_rows"),
        sample.alias("sample"),
    )


def route_questions(questions: DataFrame, whole_words: bool = False, first_number: bool = False):
    """question_id, question, intent and po_id for every question."""
    return _with_ids(classify_questions(questions, whole_words), first_number)


def requested_orders(with_ids: DataFrame) -> DataFrame:
    """The distinct order ids that routed questions ask about, in the column ``po_id``."""
    return with_ids.select("po_id").where(F.col("po_id").isNotNull()).distinct()


def answer_with_text(
    questions: DataFrame,
    reorder_status: DataFrame,
    recent_orders: DataFrame,
    order_detail: DataFrame,
    suppliers: DataFrame,
    whole_words: bool = False,
    first_number: bool = False,
) -> DataFrame:
    """``answer_questions`` with the question text kept, for prompt building."""
    return _answer(
        questions,
        reorder_status,
        recent_orders,
        order_detail,
        suppliers,
        whole_words,
        first_number,
        keep_text=True,
    )


def _answer(
    questions: DataFrame,
    reorder_status: DataFrame,
    recent_orders: DataFrame,
    order_detail: DataFrame,
    suppliers: DataFrame,
    whole_words: bool,
    first_number: bool,
    keep_text: bool,
) -> DataFrame:
    with_ids = route_questions(questions, whole_words, first_number)
    if not keep_text:
        with_ids = with_ids.drop("question")
    requested = requested_orders(with_ids)
    # Each result is counted and sampled, so it is computed once and stored in between.
    reorder_status, recent_orders, asked = stage_together(
        {
            "reorder-status": reorder_status,
            "recent-orders": recent_orders,
            "asked-orders": order_detail.join(requested, "po_id", "left_semi"),
        }
    )
    shared = shared_answers(reorder_status, recent_orders, suppliers)
    per_order = order_answers(asked, None, order_detail_order())
    return attach_answers(with_ids, shared, per_order)


def _with_ids(classified: DataFrame, first_number: bool) -> DataFrame:
    number = (text.first_number if first_number else text.all_digits_number)(F.col("question"))
    return classified.withColumn(
        "po_id", F.when(F.col("intent") == PO_EXPLANATION, number).cast("long")
    )


def answer_questions(
    questions: DataFrame,
    reorder_status: DataFrame,
    recent_orders: DataFrame,
    order_detail: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """question_id, intent, po_id, outcome, result_rows, sample (up to five JSON rows)."""
    return _answer(
        questions,
        reorder_status,
        recent_orders,
        order_detail,
        suppliers,
        whole_words=False,
        first_number=False,
        keep_text=False,
    )


PROMPT_HEAD = "You are an assistant for the ERP system of a fabric-trading business.\n\nQuestion:\n"
PROMPT_ROWS = "\n\nRows from the ERP data, one JSON object per row (at most five):\n"
PROMPT_TAIL = (
    "\n\nExplain in plain business language what these rows show and how they answer "
    "the question."
)


def build_prompts(answers: DataFrame, model: str) -> DataFrame:
    """One generation request per answered (``ok``) question.

    ``answers`` needs question_id, question, outcome and sample.  The request
    is a JSON object with exactly the keys model, prompt and stream (false).
    """
    prompt = F.concat(
        F.lit(PROMPT_HEAD),
        F.col("question"),
        F.lit(PROMPT_ROWS),
        F.array_join("sample", "\n"),
        F.lit(PROMPT_TAIL),
    )
    request = F.to_json(
        F.struct(
            F.lit(model).alias("model"), F.col("prompt"), F.lit(False).alias("stream")
        )
    )
    return (
        answers.where(F.col("outcome") == "ok")
        .select("question_id", F.lit(model).alias("model"), prompt.alias("prompt"))
        .withColumn("request", request)
    )


Generator = Callable[[pd.Series], pd.DataFrame]


def explain_answers(
    prompts: DataFrame, generate: Generator, n_tasks: int | None = None
) -> DataFrame:
    """Calls ``generate`` once per distinct request and attaches the reply to each question.

    ``generate`` receives a pandas Series of request bodies and returns a
    DataFrame with integer ``status_code`` and string ``body`` per request, in
    order.  It runs on executors inside ``mapInPandas`` over Arrow batches.
    Requests are de-duplicated and joined back on a SHA-256 key.  The distinct
    ones are spread over ``n_tasks`` tasks (by default one per core), however
    little data they are: the calls take the time, not the bytes.
    """
    n_tasks = n_tasks or prompts.sparkSession.sparkContext.defaultParallelism

    def call(batches):
        for batch in batches:
            reply = generate(batch["request"])
            yield pd.DataFrame(
                {
                    "request_key": batch["request_key"].to_numpy(),
                    "status_code": reply["status_code"].astype("int32").to_numpy(),
                    "body": reply["body"].to_numpy(),
                }
            )

    keyed = prompts.select("question_id", "request", F.sha2("request", 256).alias("request_key"))
    requests = (
        keyed.select("request_key", "request")
        .dropDuplicates(["request_key"])
        .repartition(n_tasks, "request_key")
    )
    replies = requests.mapInPandas(call, "request_key string, status_code int, body string")
    return keyed.select("question_id", "request_key").join(replies, "request_key").select(
        "question_id", "status_code", "body"
    )


def collect_explanations(responses: DataFrame) -> DataFrame:
    """Sorts replies into transport errors, bodies without an answer, and answers."""
    has_answer = F.coalesce(
        F.array_contains(F.json_object_keys("body"), "response"), F.lit(False)
    )
    kind = (
        F.when(F.col("status_code") != 200, F.lit("transport_error"))
        .when(~has_answer, F.lit("missing_response"))
        .otherwise(F.lit("ok"))
    )
    answer = F.when(kind == "ok", F.get_json_object("body", "$.response"))
    return responses.select(
        "question_id", F.col("status_code").cast("int"), kind.alias("kind"), answer.alias("answer")
    )


def _sql_intent(whole_words: bool) -> str:
    def test(words: tuple[str, ...]) -> str:
        if whole_words:
            parts = [
                f"regexp_matches(lower(question), '(^|[^\\p{{L}}\\p{{Nd}}]){w}($|[^\\p{{L}}\\p{{Nd}}])')"
                for w in words
            ]
        else:
            parts = [f"contains(lower(question), '{w}')" for w in words]
        return " OR ".join(parts)

    return f"""CASE WHEN question IS NULL THEN 'UNKNOWN'
         WHEN {test(REORDER_KEYWORDS)} THEN 'REORDER_STATUS'
         WHEN {test(ORDER_KEYWORDS)} THEN
              CASE WHEN regexp_matches(question, '\\p{{Nd}}') THEN 'PO_EXPLANATION'
                   ELSE 'PURCHASE_ORDERS' END
         WHEN {test(SUPPLIER_KEYWORDS)} THEN 'SUPPLIERS'
         ELSE 'UNKNOWN' END"""


def _sql_digits() -> str:
    src, dst = text.decimal_digit_table()
    return f"translate(question, '{src}', '{dst}')"


CLASSIFY_QUESTIONS_SQL = f"SELECT question_id, question, {_sql_intent(False)} AS intent FROM questions"
CLASSIFY_QUESTIONS_WHOLE_WORDS_SQL = (
    f"SELECT question_id, {_sql_intent(True)} AS intent FROM questions"
)
EXTRACT_ORDER_IDS_SQL = f"""
SELECT question_id, intent,
       CASE WHEN intent = 'PO_EXPLANATION' THEN TRY_CAST(NULLIF(
           regexp_replace({_sql_digits()}, '[^0-9]', '', 'g'), '') AS BIGINT) END AS po_id
FROM ({CLASSIFY_QUESTIONS_SQL})"""
EXTRACT_ORDER_IDS_FIRST_NUMBER_SQL = f"""
SELECT question_id, intent,
       CASE WHEN intent = 'PO_EXPLANATION' THEN TRY_CAST(NULLIF(
           regexp_extract({_sql_digits()}, '([0-9]+)', 1), '') AS BIGINT) END AS po_id
FROM ({CLASSIFY_QUESTIONS_SQL})"""
