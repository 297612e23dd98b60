"""Each job against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from eventide.plans import actions, books, events, messages, orders, payments, text, trades, values
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "composite_key": (actions.composite_key_labels, actions.ALERT_KEY_LABEL_SQL),
    "windowed_key_count": (actions.windowed_key_count, actions.TRAILING_HOUR_KEY_COUNT_SQL),
    "action_threshold_alert": (actions.action_threshold_alert, actions.TRAILING_HOUR_ALERT_SQL),
    "hourly_action_counts": (actions.hourly_action_counts, actions.HOURLY_USER_ACTION_COUNTS_SQL),
    "bucketed_key_count": (actions.bucketed_key_count, actions.HOURLY_KEY_BUCKET_COUNTS_SQL),
    "compact_alert_key": (actions.compact_alert_key, actions.SHORT_COUNTER_KEY_SQL),
    "alert_episodes": (actions.alert_episodes, actions.ALERT_EPISODES_SQL),
    "alert_threshold_backtest": (actions.alert_threshold_backtest, actions.ALERTS_BY_SETTING_SQL),
    "action_funnel": (actions.action_funnel, actions.DAILY_FUNNEL_SQL),
    "rate_rule_alerts": (actions.rate_rule_alerts, actions.RATE_RULE_ALERTS_SQL),
    "book_delivery_report": (books.book_delivery_report, books.DELIVERY_OUTCOMES_SQL),
    "parse_delimited": (messages.parse_delimited, messages.BUS_RECORD_PARSE_SQL),
    "message_value_windows": (messages.message_value_windows, messages.NAME_VALUE_WINDOW_SUMS_SQL),
    "replayed_message_dedup": (messages.replayed_message_dedup, messages.DELIVERIES_PER_RECORD_SQL),
    "kafka_source": (messages.topic_source, messages.DECODED_TOPIC_SQL),
    "windowed_word_count": (text.windowed_word_count, text.LINE_WORDS_PER_WINDOW_SQL),
    "document_word_count": (text.document_word_count, text.DOCUMENT_WORDS_PER_WINDOW_SQL),
    "document_token_counts": (text.document_token_counts, text.DOCUMENT_WORD_TOTALS_SQL),
    "tokenize": (text.tokenize_lines, text.LINE_WORD_POSITIONS_SQL),
    "word_filter_union": (text.word_filter_union, text.CAPITAL_F_WORD_UNION_SQL),
    "count_window_average": (values.count_window_average, values.PAIR_AVERAGES_SQL),
    "running_total_per_key": (values.running_total_per_key, values.RUNNING_COUNT_AND_SUM_SQL),
    "countdown_values": (values.countdown_values, values.COUNTDOWN_EXITS_SQL),
    "map_rows": (values.map_rows, values.INCREMENTED_VALUES_SQL),
    "filter_split": (values.filter_split, values.SIGN_BRANCHES_SQL),
    "status_filter_union": (orders.status_filter_union, orders.F_STATUS_UNION_SQL),
    "discount_rule_check": (payments.discount_rule_check, payments.PAYMENT_DISCOUNT_ELIGIBILITY_SQL),
    "lineitem_discount_rule": (payments.lineitem_discount_rule, payments.LINEITEMS_UNDER_DISCOUNT_LIMIT_SQL),
    "bounded_source": (trades.bounded_source, trades.STORED_TRADES_SQL),
    "match_single": (trades.match_single, trades.SELL_EVENTS_SQL),
    "match_next": (trades.match_next, trades.SELL_NEXT_BUY_SQL),
    "match_followed_by": (trades.match_followed_by, trades.SELL_LATER_BUY_SQL),
    "match_composed": (trades.match_composed, trades.SELL_SELL_NEXT_BUY_SQL),
    "match_within": (trades.match_within, trades.SELL_BUY_WITHIN_5S_SQL),
    "match_timeouts": (trades.match_timeouts, trades.SELL_BUY_TIMEOUTS_5S_SQL),
    "match_correlated": (trades.match_correlated, trades.SELL_BUY_CLOSE_VALUE_SQL),
    "trade_pattern_report": (trades.trade_pattern_report, trades.THREE_SELL_PATTERNS_SQL),
    "trade_patterns_by_type": (trades.trade_patterns_by_type, trades.SELL_PATTERNS_BY_TYPE_SQL),
    "rule_driven_patterns": (trades.rule_driven_patterns, trades.RULE_MATCHES_SQL),
    "rule_pattern_timeouts": (trades.rule_pattern_timeouts, trades.RULE_TIMEOUTS_SQL),
    "pattern_rule_report": (trades.pattern_rule_report, trades.RULE_REPORT_SQL),
    "rule_match_chains": (trades.rule_match_chains, trades.MATCH_CHAINS_SQL),
    "tumbling_sum": (trades.tumbling_sum, trades.ACCOUNT_MINUTE_SUMS_SQL),
    "with_event_time": (trades.with_event_time, trades.LATE_AGAINST_ZERO_DELAY_WATERMARK_SQL),
    "event_purchase_single": (events.event_purchase_single, events.PURCHASE_EVENTS_SQL),
    "event_click_next_purchase": (events.event_click_next_purchase, events.CLICK_NEXT_PURCHASE_SQL),
    "event_click_followed_by_purchase": (events.event_click_followed_by_purchase, events.CLICK_LATER_PURCHASE_SQL),
    "event_view_click_purchase": (events.event_view_click_purchase, events.VIEW_CLICK_NEXT_PURCHASE_SQL),
    "event_click_purchase_within_day": (events.event_click_purchase_within_day, events.CLICK_PURCHASE_WITHIN_DAY_SQL),
    "event_click_purchase_close_value": (events.event_click_purchase_close_value, events.CLICK_PURCHASE_CLOSE_VALUE_SQL),
    "event_click_timeouts": (events.event_click_timeouts, events.CLICK_TIMEOUTS_DAY_SQL),
    "event_trailing_hour_alert": (events.event_trailing_hour_alert, events.USER_TYPE_TRAILING_HOUR_ALERT_SQL),
    "event_hourly_counts": (events.event_hourly_counts, events.USER_TYPE_HOURLY_COUNTS_SQL),
    "event_value_pair_avg": (events.event_value_pair_avg, events.USER_VALUE_PAIR_CENTS_SQL),
    "conform_to_table": (books.conform_to_table, books.BOOK_CONTRACT_CHECK_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    from tests.conftest import data_root

    root = data_root()
    data_dir = f"{root}/{folder}" if folder != "odd" else f"{root.rstrip('/')}/odd"
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    assert_same(got, want)
