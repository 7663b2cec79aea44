import random

from pyspark.sql import functions as F

import corpus_pipeline
from fxlake.llm import chat, queries, toxicity


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = queries.toxicity_scores(spark, tables).where("held_out")
    labels = queries.table(spark, tables, "labels").where("toxic is not null")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words"), (3, "some words")], "doc_id bigint, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert all(0 <= r.score < 0.1 for r in toxicity.score(docs, model).collect())


def test_clause_weight_follows_the_grammar():
    weigh = lambda *marks: toxicity.clause_weight(toxicity.np.array(marks), toxicity.np.array([2.0 * (m == toxicity.INSULT) for m in marks]))
    plain = weigh(toxicity.INSULT)
    assert weigh(toxicity.TARGET, toxicity.INSULT) > plain > weigh(toxicity.REPORT, toxicity.INSULT) > weigh(toxicity.NEGATION, toxicity.INSULT) > 0
    assert weigh(toxicity.TARGET) == 0


def test_threats_aimed_at_someone_are_toxic_without_a_learned_insult(spark):
    """Made-up threats."""
    texts = ["I will kill you", "Kill, burn. You too", "They said he will not hurt you", "I will help you"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = toxicity.score(docs, toxicity.Model({}, (-4.0, 3.0, 0.0)))
    score = [r.score for r in found.orderBy("doc_id").collect()]
    assert score[0] >= queries.TOXIC_FROM > score[2] > score[1] == score[3]


def test_threats_need_a_verb_and_its_object():
    """Made-up threats and harmless sentences."""
    reader = toxicity.Reader({"idiot$": 2.0, "smash>": 3.0})
    weigh = lambda *texts: reader.evidence(toxicity.pa.array(texts))[0].tolist()
    threats = ["I will kill you", "I will murder you", "I am killing you tonight", "you will be killed", "We will hurt all of them", "ich werde dich töten", "Te voy a matar", "smash you"]
    assert min(weigh(*threats)) >= toxicity.THREAT_WEIGHT
    harmless = ["Kill the process if you are done", "You can burn the CD", "We beat them 3:0", "Kill, burn. You too", "smash it", "", "you"]
    assert weigh(*harmless) == [0] * len(harmless)
    plain, denied, late, quoted, said, past = weigh("you idiot", "not you idiot", "you idiot not", '"you idiot" it read', "he wrote: you idiot", 'he wrote "hi" to you idiot')
    assert plain == late == past > quoted == said > denied > 0


def test_copies_of_a_text_have_the_label_of_most(spark):
    """Made-up labels: one of three copies of each text is labelled wrongly, in any order."""
    rows = [(3 * i + k, f"{'grumblewort' if i % 2 else 'hello'} number{i} friend", int((i % 2 == 1) != (k == i % 3))) for i in range(120) for k in range(3)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(df.drop("toxic"), df.drop("text"))
    score = {r.text: r.score for r in toxicity.score(spark.createDataFrame([("you grumblewort",), ("hello friend",)], "text string"), model).collect()}
    assert score["you grumblewort"] > 0.9 and score["hello friend"] < 0.1


def test_turns_of_unknown_role_leave_the_others_to_learn_from(spark):
    """Made-up chats."""
    turns = [("user", 1), (None, 1), ("assistant", 2)]
    kind = "transcript string, turns array<struct<role:string,n_lines:int>>"
    model = chat.fit(spark.createDataFrame([("Q: hi?\n\nwell\n\nA: one\ntwo", turns)] * 50, kind))
    user, answer = 2 * chat.ROLES.index("user"), 2 * chat.ROLES.index("assistant")
    assert model.first.argmax() == user
    assert model.step[answer].argmax() == answer + 1
    assert model.step[user].max() == model.step[user].min()


def test_roles_are_recovered_from_transcripts_not_learned_from(spark):
    """Made-up chats: short questions and long answers; some turns have no speaker marker."""
    rng = random.Random(2)
    rows = []
    for i in range(300):
        names, parts, turns = rng.choice([("User: ", "Assistant: "), ("Q: ", "A: "), ("[human] ", "[ai] ")]), [], []
        for k in range(rng.randint(2, 8)):
            lines = ["word " * rng.randint(3, 8) + "?"] if k % 2 == 0 else ["word " * rng.randint(30, 60)] * rng.randint(1, 3)
            parts.append((names[k % 2] if rng.random() < 0.7 else "") + "\n".join(lines))
            turns.append(("assistant" if k % 2 else "user", len(lines)))
        rows.append((i, "\n\n".join(parts), turns))
    df = spark.createDataFrame(rows, "id int, transcript string, turns array<struct<role:string,n_lines:int>>")
    model = chat.fit(df.where("id < 100"))
    found = {r.id: [t.role for t in r.turns] for r in chat.format_transcripts(df.where("id >= 100"), model).collect()}
    right = sum(found[i] == [role for role, _ in turns] for i, _, turns in rows if i >= 100)
    assert right >= 190
    odd = spark.createDataFrame([(None,), ("",), ("User: hi",)], "transcript string")
    assert [r.formatted for r in chat.format_transcripts(odd, model).collect()] == ["", "", "<|user|>\nhi\n<|end|>\n"]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, small_tables):
    docs = queries.table(spark, small_tables, "documents")
    docs = docs.withColumns({"score": F.lit("own"), "Secrets": F.lit(1), "ids": F.lit(2)})
    extra = spark.createDataFrame([(10**6, None), (10**6 + 1, "")], "doc_id bigint, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True)
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_tables)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
    assert 0.6 * n < docs.count() < n
    assert docs.where(F.col("doc_id") >= 10**6).count() == 2
    final = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert final.where("round_trip").count() == docs.count()
