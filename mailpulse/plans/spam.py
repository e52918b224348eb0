"""Training the spam filter on labelled mail and applying it to a study's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailpulse.operators import spam
from mailpulse.plans.study import MailStudy
from mailpulse.session import work_root
from mailpulse.sources.corpus import corpus_load
from mailpulse.sources.tables import MailTables


def trained_spam_model(t: MailTables):
    """The model trained on the training share, and the tokenised corpus with ``label`` and ``train``.

    The tokenised corpus is checkpointed once: training makes several passes
    over it and scoring one more, and tokenising is the costly part.
    """
    work_root(t.spark)
    docs = spam.train_test_split(corpus_load(t.spam_corpus), keep_text=True)
    tokens = spam.corpus_tokenize(docs, t.stop_words, carry=("label", "train")).checkpoint()
    return spam.spam_train(tokens.where("train")), tokens


def ham_messages(study: MailStudy) -> DataFrame:
    """Messages that a filter trained on the study's labelled mail keeps, as the stage ``ham``."""
    t = study.tables
    model, _ = trained_spam_model(t)
    path = study.path("spam_model")
    model.save(path)
    reloaded = spam.SpamModel.load(study.spark, path)
    return study.stage("ham", lambda: spam.spam_filter(study.messages(), t.stop_words, reloaded))
