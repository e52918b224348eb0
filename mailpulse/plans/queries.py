"""Every job of the library as a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the input tables as Parquet files
(mail_entries, archive_files, custodians, stock_prices, spam_corpus,
sentiment_terms, stop_words).  Jobs that must write tables or exports do so
under a fresh folder in the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse import config
from mailpulse.operators import messages as msg
from mailpulse.operators import reports, sketches, smoothing, spam, stats, studies, weekly
from mailpulse.operators.mailboxes import mailbox_pages
from mailpulse.operators.participants import RosterMatcher
from mailpulse.operators.ranking import first_of_each, global_rank
from mailpulse.operators.sentiment import Lexicon, polarity_vote as vote, sentence_score as score_sentences
from mailpulse.operators.sentiment import score_messages as score, sentence_split as split_sentences
from mailpulse.operators.series import complete_pairs as keep_complete, daily_sentiment, date_range_filter
from mailpulse.operators.series import mailbox_daily_sentiment, mailbox_price_join, person_price_join
from mailpulse.operators.series import series_extent as extent
from mailpulse.plans import incremental
from mailpulse.plans.models import compare_with_word_list, labelled_sentences, saved_sentence_model, score_with_model
from mailpulse.plans.spam import ham_messages, trained_spam_model
from mailpulse.plans.study import MailStudy
from mailpulse.session import fresh_dir, work_root
from mailpulse.sinks import series_files
from mailpulse.sources import archives as arch
from mailpulse.sources.corpus import corpus_load as load_corpus
from mailpulse.sources.prices import price_load as load_prices, price_quarantine
from mailpulse.sources.roster import report_unmatchable, roster_load as load_roster
from mailpulse.sources.tables import MailTables
from mailpulse.sources.volumes import open_volumes

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str) -> MailTables:
    return MailTables(spark, data_dir)


def _study(spark: SparkSession, data_dir: str, name: str) -> MailStudy:
    return MailStudy(_tables(spark, data_dir), fresh_dir(spark, name))


def _raw(t: MailTables) -> DataFrame:
    return arch.raw_messages(arch.archive_scan(t.archive_files), t.mail_entries)


def _per_member(t: MailTables, narrow) -> DataFrame:
    """Small columns of each distinct message, computed before copies are removed."""
    return arch.per_member(arch.archive_scan(t.archive_files), t.mail_entries, narrow)


def _openings(t: MailTables) -> DataFrame:
    """Parsed messages as a lazy plan, with as much of each body as sentiment reads."""
    roster = load_roster(t.custodians)
    opening = F.substring("body", 1, config.MAX_SENTENCE_CHARS)
    return _per_member(t, lambda raw: msg.parse_messages(raw, roster).messages.withColumn("body", opening))


def _scored(t: MailTables) -> DataFrame:
    return score(_openings(t), Lexicon.build(t.sentiment_terms))


# Sources and extraction -------------------------------------------------------


def archive_scan(spark, data_dir):
    """Listed zip archives and the mailbox each belongs to."""
    return arch.archive_scan(_tables(spark, data_dir).archive_files)


def unzip_archives(spark, data_dir):
    """Raw message rows, written with the mailboxes list and read back."""
    return _study(spark, data_dir, "unzip_archives").raw()


def zip_archive_extract(spark, data_dir):
    """Messages of archives delivered as zip files, beside a table of mailboxes and the reasons why others cannot be read."""
    study = _study(spark, data_dir, "zip_archive_extract")
    volumes = study.tables.archive_volumes
    study.stage("mailboxes", lambda: arch.mailbox_list(arch.archive_scan(volumes)))
    outcome = F.when(F.col("problem").isNull(), "read").otherwise("unreadable")
    opened = study.stage("raw", lambda: open_volumes(volumes).withColumn("outcome", outcome), ["outcome"])
    problems = opened.where("outcome = 'unreadable'")
    log.warning("%d archives or members cannot be read; see %s", problems.count(), study.path("raw/outcome=unreadable"))
    return opened.where("outcome = 'read'").select("path", "mailbox", "entry", "text")


def archive_member_audit(spark, data_dir):
    """Member counts by kind per archive, written next to the raw table."""
    study = _study(spark, data_dir, "archive_member_audit")
    study.raw()
    return study.audit()


def roster_load(spark, data_dir):
    """The roster with normalised roles and a flag for unusable names."""
    roster = load_roster(_tables(spark, data_dir).custodians)
    report_unmatchable(roster)
    return roster


def price_load(spark, data_dir):
    """Typed daily prices; unreadable dates are written to a quarantine table."""
    t = _tables(spark, data_dir)
    price_quarantine(t.stock_prices).write.mode("overwrite").parquet(fresh_dir(spark, "price_quarantine"))
    return load_prices(t.stock_prices)


def corpus_load(spark, data_dir):
    """Labelled spam (0.0) and ham (1.0) documents."""
    return load_corpus(_tables(spark, data_dir).spam_corpus)


# Parsing ------------------------------------------------------------------------


def header_extract(spark, data_dir):
    return _per_member(_tables(spark, data_dir), msg.header_extract)


def sent_time_parse(spark, data_dir):
    return _per_member(_tables(spark, data_dir), msg.sent_time_parse)


def _cleaning_stage(spark, data_dir, column):
    steps = msg.cleaning_steps(_raw(_tables(spark, data_dir)))
    return steps.select("message_id", F.col(column).alias("body_out"))


def footer_strip(spark, data_dir):
    return _cleaning_stage(spark, data_dir, "after_footer")


def forward_banner_strip(spark, data_dir):
    return _cleaning_stage(spark, data_dir, "after_banner")


def quoted_reply_strip(spark, data_dir):
    return _cleaning_stage(spark, data_dir, "after_reply")


def inline_header_strip(spark, data_dir):
    return _cleaning_stage(spark, data_dir, "after_inline")


def _resolved(t: MailTables, unfold: bool) -> DataFrame:
    roster = load_roster(t.custodians)
    return _per_member(t, lambda raw: msg.participant_resolve(raw, roster, unfold))


def participant_resolve(spark, data_dir):
    return _resolved(_tables(spark, data_dir), unfold=False)


def participant_resolve_unfolded(spark, data_dir):
    return _resolved(_tables(spark, data_dir), unfold=True)


def reject_report(spark, data_dir):
    return _per_member(_tables(spark, data_dir), msg.reject_report)


def parse_messages(spark, data_dir):
    """Parsed messages; writes the messages and rejects tables."""
    study = _study(spark, data_dir, "parse_messages")
    study.rejects()
    return study.messages()


def mailbox_nest(spark, data_dir):
    """Each mailbox's messages in order of time, in pages; the written ones hold every parsed column."""
    study = _study(spark, data_dir, "mailbox_nest")
    pages = study.stage("pages", lambda: mailbox_pages(study.messages(), study.mailboxes()))
    shown = lambda m: F.struct(*(m[c].alias(c) for c in ("message_id", "sent_at", "subject", "body")))
    return pages.select("mailbox", "page", F.transform("messages", shown).alias("messages"))


def retention_counts(spark, data_dir):
    study = _study(spark, data_dir, "retention_counts")
    return reports.retention_counts(study.parsed().table, study.mailboxes())


def message_sample(spark, data_dir):
    sample = msg.message_sample(_openings(_tables(spark, data_dir)), config.SAMPLE_SEED, config.SAMPLE_FRACTION)
    return sample.select("mailbox", "message_id", "sent_at", "subject")


# Sentiment ----------------------------------------------------------------------


def sentence_split(spark, data_dir):
    return split_sentences(_openings(_tables(spark, data_dir)))


def sentence_score(spark, data_dir):
    t = _tables(spark, data_dir)
    return score_sentences(split_sentences(_openings(t)), Lexicon.build(t.sentiment_terms))


def sentence_score_model(spark, data_dir):
    """Sentence classes by a model trained on human labels and loaded from where it was saved."""
    t = _tables(spark, data_dir)
    model = saved_sentence_model(labelled_sentences(t.sentence_labels), fresh_dir(spark, "sentence_model"))
    return score_with_model(split_sentences(_openings(t)), model).select("message_id", "pos", "score")


def sentence_model_training(spark, data_dir):
    """Classes of held-out sentences by the trained model and by the word list, beside the human label."""
    t = _tables(spark, data_dir)
    labelled = labelled_sentences(t.sentence_labels)
    model = saved_sentence_model(labelled, fresh_dir(spark, "sentence_model"))
    held_out = labelled.where(~F.col("train")).select("sentence_id", "label", "sentence")
    by_list = score_sentences(
        held_out.select(F.col("sentence_id").alias("message_id"), F.lit(0).alias("pos"), "sentence"),
        Lexicon.build(t.sentiment_terms),
    ).select(F.col("message_id").alias("sentence_id"), F.col("score").alias("list_score"))
    compared = score_with_model(held_out, model).join(by_list, "sentence_id")
    path = fresh_dir(spark, "sentence_model_training")
    compared.select("sentence_id", "label", F.col("score").alias("prediction"), "list_score").write.parquet(path)
    result = spark.read.parquet(path)
    right = [F.avg((F.col(c) == F.col("label")).cast("double")) for c in ("prediction", "list_score")]
    log.info("held-out accuracy: model %s, word list %s", *result.agg(*right).first())
    return result


def model_sentiment_study(spark, data_dir):
    """Each message's sentiment by the model trained on human labels, beside that by the word list.

    How both follow the share price is written as ``score_correlations``.
    """
    study = _study(spark, data_dir, "model_sentiment_study")
    model = saved_sentence_model(labelled_sentences(study.tables.sentence_labels), study.path("sentence_model"))
    both = study.stage("both_scores", lambda: compare_with_word_list(study.messages(), study.scored(), model))
    scores = ["list_sentiment", "model_sentiment"]
    found = study.stage(
        "score_correlations", lambda: stats.score_correlations(both, scores, study.mailboxes(), study.prices)
    )
    for r in found.where(F.col("mailbox") == config.OVERALL_SERIES).collect():
        log.info("%s and the close: correlation %s over %d days", r.score, r.correlation, r.points)
    return both.select("mailbox", "message_id", "sentences", *scores)


def polarity_vote(spark, data_dir):
    t = _tables(spark, data_dir)
    return vote(_openings(t), Lexicon.build(t.sentiment_terms))


def score_messages(spark, data_dir):
    """Scored messages; writes the scored table."""
    return _study(spark, data_dir, "score_messages").scored()


def sender_sentiment_summary(spark, data_dir):
    return reports.sender_sentiment_summary(_scored(_tables(spark, data_dir)))


def correspondence_pairs(spark, data_dir):
    return reports.correspondence_pairs(_scored(_tables(spark, data_dir)))


def mailbox_daily_activity(spark, data_dir):
    return reports.mailbox_daily_activity(_scored(_tables(spark, data_dir)))


def sentiment_quantiles_approx(spark, data_dir):
    return sketches.sentiment_quantiles_approx(_scored(_tables(spark, data_dir)))


def distinct_senders_approx(spark, data_dir):
    return sketches.distinct_senders_approx(_per_member(_tables(spark, data_dir), msg.sender_days))


# Daily series and statistics ----------------------------------------------------


def daily_sentiment_series(spark, data_dir):
    """Overall daily series; exported as one JSON array."""
    return _study(spark, data_dir, "daily_sentiment_series").overall_series()


def mailbox_sentiment_series(spark, data_dir):
    """Per-mailbox daily series; exported as one JSON array per mailbox."""
    return _study(spark, data_dir, "mailbox_sentiment_series").mailbox_series()


def correlation_report(spark, data_dir):
    """Mailboxes ranked by sentiment-price correlation; exported as JSON."""
    return _study(spark, data_dir, "correlation_report").correlations().select(
        "rank", "mailbox", "correlation", "points"
    )


def mail_sentiment_study(spark, data_dir):
    """The whole study, every stage written; resumes from completed stages."""
    return _study(spark, data_dir, "mail_sentiment_study").run()


def _overall_smoothed(study: MailStudy) -> DataFrame:
    window = date_range_filter(study.overall_series(), config.STATS_FIRST_DAY, config.STATS_LAST_DAY)
    spans = {
        "close_smooth": ("close", config.CLOSE_SPAN),
        "sentiment_smooth": ("sentiment", config.SENTIMENT_SPAN),
    }
    return smoothing.ewm_smooth(window, [], "date", spans).select("date", "close_smooth", "sentiment_smooth")


def overall_smoothed_series(spark, data_dir):
    return _overall_smoothed(_study(spark, data_dir, "overall_smoothed_series"))


def _mailbox_smoothed(study: MailStudy) -> DataFrame:
    window = date_range_filter(study.mailbox_series(), config.STATS_FIRST_DAY, config.STATS_LAST_DAY)
    filled = smoothing.linear_interpolate(window, ["mailbox"], "date", "close", "close_filled")
    spans = {"sentiment_smooth": ("sentiment", config.MAILBOX_SENTIMENT_SPAN)}
    smoothed = smoothing.ewm_smooth(filled, ["mailbox"], "date", spans)
    return smoothed.select("mailbox", "date", "close_filled", "sentiment_smooth")


def mailbox_smoothed_series(spark, data_dir):
    return _mailbox_smoothed(_study(spark, data_dir, "mailbox_smoothed_series"))


def mailbox_smoothed_correlation(spark, data_dir):
    """Mailboxes ranked by how their smoothed sentiment follows the gap-filled close."""
    study = _study(spark, data_dir, "mailbox_smoothed_correlation")
    found = stats.grouped_correlation(
        _mailbox_smoothed(study), study.mailboxes(), "close_filled", "sentiment_smooth"
    )
    order = [F.desc_nulls_last(F.round("correlation", 9)), F.asc("mailbox")]
    return global_rank(found, order).select("rank", "mailbox", "correlation", "points")


def mailbox_weekly_correlation(spark, data_dir):
    """How each mailbox's weekly mean sentiment follows the weekly mean close."""
    study = _study(spark, data_dir, "mailbox_weekly_correlation")
    by_week = weekly.mailbox_weekly(study.mailbox_series())
    return stats.grouped_correlation(by_week, study.mailboxes(), "close", "sentiment")


def person_daily_sentiment(spark, data_dir):
    """The daily mean sentiment of what each roster person sent, beside the day's prices."""
    study = _study(spark, data_dir, "person_daily_sentiment")
    return person_price_join(study.scored(), study.roster, study.prices)


def mailbox_influence(spark, data_dir):
    """How far each mailbox moves the company's sentiment on each day."""
    return studies.mailbox_influence(_study(spark, data_dir, "mailbox_influence").scored())


def sentiment_lead_lag(spark, data_dir):
    """Whether sentiment runs ahead of the share price or behind it, overall and per mailbox."""
    study = _study(spark, data_dir, "sentiment_lead_lag")
    overall = F.lit(config.OVERALL_SERIES).alias("mailbox")
    scored = study.scored()
    series = daily_sentiment(scored).select(overall, "date", "sentiment").union(mailbox_daily_sentiment(scored))
    names = study.mailboxes().union(spark.range(1).select(overall))
    return studies.sentiment_lead_lag(series, study.prices, names)


def outside_sender_study(spark, data_dir):
    """Whether mail from outside the roster changes the sentiment and its link with the share price."""
    study = _study(spark, data_dir, "outside_sender_study")
    return studies.outside_sender_study(study.scored(), study.prices)


def unique_message_corpus(spark, data_dir):
    """Messages without their copies in other mailboxes; the kept ones are written in full."""
    study = _study(spark, data_dir, "unique_message_corpus")
    copies = study.stage("message_copies", lambda: studies.message_copies(study.messages()))
    study.stage("unique_messages", lambda: study.messages().join(copies.select("message_id"), "message_id", "left_semi"))
    return copies


def smoothed_overall_correlation(spark, data_dir):
    smoothed = _overall_smoothed(_study(spark, data_dir, "smoothed_overall_correlation"))
    return stats.series_correlation(smoothed, "close_smooth", "sentiment_smooth")


def series_summary(spark, data_dir):
    smoothed = _overall_smoothed(_study(spark, data_dir, "series_summary"))
    return stats.series_summary(smoothed, {"close": "close_smooth", "sentiment": "sentiment_smooth"})


def sentiment_histogram(spark, data_dir):
    smoothed = _overall_smoothed(_study(spark, data_dir, "sentiment_histogram"))
    return stats.sentiment_histogram(smoothed, "sentiment_smooth")


def _weekly(spark, data_dir, name):
    return weekly.weekly_resample(_study(spark, data_dir, name).overall_series())


def weekly_resample(spark, data_dir):
    return _weekly(spark, data_dir, "weekly_resample")


def weekly_correlation(spark, data_dir):
    return weekly.weekly_correlation(_weekly(spark, data_dir, "weekly_correlation"))


def weekly_polynomial_trend(spark, data_dir):
    return weekly.weekly_polynomial_trend(_weekly(spark, data_dir, "weekly_polynomial_trend"))


# Exports and what reads them ----------------------------------------------------


def series_export(spark, data_dir):
    study = _study(spark, data_dir, "series_export")
    study.overall_series()
    return series_files.read_series(spark, study.path("series_json"), per_mailbox=False).drop("mailbox")


def mailbox_series_export(spark, data_dir):
    study = _study(spark, data_dir, "mailbox_series_export")
    study.mailbox_series()
    return series_files.read_series(spark, study.path("mailbox_series_json"), per_mailbox=True)


def _loaded_series(spark, data_dir, name) -> DataFrame:
    study = _study(spark, data_dir, name)
    study.overall_series()
    study.mailbox_series()
    return series_files.series_load(spark, study.path("series_json"), study.path("mailbox_series_json"))


def series_load(spark, data_dir):
    return _loaded_series(spark, data_dir, "series_load")


def mailbox_select(spark, data_dir, name=None):
    """The stored daily series of one mailbox: ``name``, or the one whose correlation rests on the most days."""
    study = _study(spark, data_dir, "mailbox_select")
    if name is None:
        ranked = study.correlations().orderBy(F.desc("points"), "mailbox").first()
        name = ranked.mailbox if ranked else config.OVERALL_SERIES
    study.overall_series()
    study.mailbox_series()
    return series_files.select_series(spark, study.path("series_json"), study.path("mailbox_series_json"), name)


def series_sort(spark, data_dir, days=20):
    """The first complete days of every series, in order."""
    pairs = keep_complete(_loaded_series(spark, data_dir, "series_sort"))
    first = first_of_each(pairs, "mailbox", [F.col("date")], days)
    return first.select("mailbox", "position", "date", "sentiment", "close")


def complete_pairs(spark, data_dir):
    return keep_complete(_loaded_series(spark, data_dir, "complete_pairs"))


def series_extent(spark, data_dir):
    return extent(keep_complete(_loaded_series(spark, data_dir, "series_extent")))


def correlation_export(spark, data_dir):
    study = _study(spark, data_dir, "correlation_export")
    study.correlations()
    return series_files.correlation_load(spark, study.path("correlations_json"))


def mailbox_catalog(spark, data_dir):
    return reports.mailbox_catalog(_study(spark, data_dir, "mailbox_catalog").correlations())


def delivery_impact_report(spark, data_dir):
    """What a new delivery of archives changes in each mailbox's correlation.

    The finished study is stored by mailbox, and the delivery is merged into it.
    """
    study = _study(spark, data_dir, "delivery_impact_report")
    scored = incremental.scored_table(spark, study.path("scored_store"))
    series = incremental.series_table(spark, study.path("series_store"))
    incremental.merge_scored(scored, series, study.scored())
    known = study.mailboxes()
    before = study.stage("before", lambda: incremental.mailbox_correlations(series.read(), known, study.prices))

    volumes = study.tables.archive_volumes
    message_id = F.concat("path", F.lit("/"), "entry").alias("message_id")

    def delivered() -> DataFrame:
        raw = open_volumes(volumes).where("problem is null").select("mailbox", message_id, "text")
        return score(msg.parse_messages(raw, study.roster).messages, study.lexicon)

    new = study.stage("delivered", delivered)
    incremental.merge_scored(scored, series, new)
    touched = new.select("mailbox").distinct()
    after = incremental.mailbox_correlations(series.read_where(touched), touched, study.prices)
    names = known.union(arch.mailbox_list(arch.archive_scan(volumes))).distinct()
    return incremental.delivery_impact(before, after, new, names)


# Spam ---------------------------------------------------------------------------


def _corpus_tokens(t: MailTables) -> DataFrame:
    return spam.corpus_tokenize(load_corpus(t.spam_corpus), t.stop_words)


def corpus_tokenize(spark, data_dir):
    return _corpus_tokens(_tables(spark, data_dir))


def corpus_stem(spark, data_dir):
    return spam.corpus_stem(_corpus_tokens(_tables(spark, data_dir)))


def term_frequency(spark, data_dir):
    return spam.term_frequency(_corpus_tokens(_tables(spark, data_dir)))


def hashed_term_frequency(spark, data_dir):
    return spam.hashed_term_frequency(_corpus_tokens(_tables(spark, data_dir)))


def idf_fit(spark, data_dir):
    tokens = _corpus_tokens(_tables(spark, data_dir))
    return spam.idf_fit(spam.term_frequency(tokens), tokens.count())


def tfidf_transform(spark, data_dir):
    tokens = _corpus_tokens(_tables(spark, data_dir))
    tf = spam.term_frequency(tokens)
    return spam.tfidf_transform(tf, spam.idf_fit(tf, tokens.count()))


def train_test_split(spark, data_dir):
    return spam.train_test_split(load_corpus(_tables(spark, data_dir).spam_corpus))


def spam_train(spark, data_dir):
    model, _ = trained_spam_model(_tables(spark, data_dir))
    return model.likelihoods()


def _test_scores(model: spam.SpamModel, tokens: DataFrame) -> DataFrame:
    scores = spam.spam_score(tokens.where(~F.col("train")), model)
    return scores.select("doc_id", "label", "spam_probability", "prediction")


def spam_score(spark, data_dir):
    return _test_scores(*trained_spam_model(_tables(spark, data_dir)))


def spam_accuracy(spark, data_dir):
    return spam.spam_accuracy(_test_scores(*trained_spam_model(_tables(spark, data_dir))))


def spam_model_training(spark, data_dir):
    """Held-out accuracy; the trained model is saved for the spam filter."""
    model, tokens = trained_spam_model(_tables(spark, data_dir))
    model.save(fresh_dir(spark, "spam_model"))
    right = (F.col("prediction") == F.col("label")).cast("double").alias("right")
    trained_on = tokens.where("train").select(F.lit(None).cast("double").alias("right"))
    return _test_scores(model, tokens).select(right).union(trained_on).agg(
        F.count_if(F.col("right").isNull()).alias("n_train"), F.count("right").alias("n_test"), F.avg("right").alias("accuracy")
    )


def spam_model_store(spark, data_dir):
    """Train, save and reload the model; returns the reloaded per-term table."""
    model, _ = trained_spam_model(_tables(spark, data_dir))
    path = fresh_dir(spark, "spam_model_store")
    model.save(path)
    return spam.SpamModel.load(spark, path).likelihoods()


def spam_filter_messages(spark, data_dir):
    """Ham messages (all parsed columns are written to the ham table)."""
    study = _study(spark, data_dir, "spam_filter_messages")
    ham = ham_messages(study)
    before = study.messages().groupBy("mailbox").count().withColumnRenamed("count", "parsed")
    after = ham.groupBy("mailbox").count().withColumnRenamed("count", "ham")
    study.stage("ham_counts", lambda: before.join(after, "mailbox", "left"))
    return ham.select("mailbox", "message_id", "spam_probability")


def mailbox_spam_share(spark, data_dir):
    study = _study(spark, data_dir, "mailbox_spam_share")
    return reports.mailbox_spam_share(study.messages(), ham_messages(study), study.mailboxes())


def ham_correlation_report(spark, data_dir):
    """The correlation report over the messages the spam filter keeps."""
    study = _study(spark, data_dir, "ham_correlation_report")
    ham_ids = ham_messages(study).select("message_id")
    scored = study.scored().join(ham_ids, "message_id", "left_semi")
    series = mailbox_price_join(mailbox_daily_sentiment(scored), study.mailboxes(), study.prices)
    return stats.correlation_report(series, study.mailboxes())


# Streams ------------------------------------------------------------------------


def _member_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from mailpulse.streaming.sources import member_stream

    # The table may be one file or a folder of part files; only a pattern matches both.
    return member_stream(spark, f"{data_dir.rstrip('/')}/mail_entries.parque[t]")


def incremental_mail_ingest(spark, data_dir):
    """Parsed messages kept current from the member stream; returns the messages table."""
    from mailpulse.streaming.ingest import run_ingest

    t = _tables(spark, data_dir)
    run_dir = fresh_dir(spark, "incremental_mail_ingest")
    members = _member_stream(spark, data_dir)
    matcher = RosterMatcher.build(load_roster(t.custodians))
    return run_ingest(members, arch.archive_scan(t.archive_files), matcher, run_dir, f"{run_dir}/_checkpoint")


def streaming_daily_sentiment(spark, data_dir):
    """The overall daily series maintained from the member stream."""
    from mailpulse.streaming.daily import start_daily_series

    t = _tables(spark, data_dir)
    run_dir = fresh_dir(spark, "streaming_daily_sentiment")
    query = start_daily_series(
        _member_stream(spark, data_dir),
        arch.archive_scan(t.archive_files),
        RosterMatcher.build(load_roster(t.custodians)),
        Lexicon.build(t.sentiment_terms),
        load_prices(t.stock_prices),
        f"{run_dir}/series",
        f"{run_dir}/_checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run_dir}/series")


def streaming_spam_filter(spark, data_dir):
    """Ham messages appended from the member stream with a fixed, saved model."""
    from mailpulse.streaming.spam import start_spam_filter

    t = _tables(spark, data_dir)
    run_dir = fresh_dir(spark, "streaming_spam_filter")
    model, _ = trained_spam_model(t)
    model.save(f"{run_dir}/model")
    query = start_spam_filter(
        _member_stream(spark, data_dir),
        arch.archive_scan(t.archive_files),
        RosterMatcher.build(load_roster(t.custodians)),
        t.stop_words,
        spam.SpamModel.load(spark, f"{run_dir}/model"),
        f"{run_dir}/ham",
        f"{run_dir}/_checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run_dir}/ham").select("mailbox", "message_id", "spam_probability")
