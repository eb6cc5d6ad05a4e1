"""Catalog of the report jobs by name, for the command line and for tests."""

from __future__ import annotations

from tradeflow.plans import catalog, landed, market, wire

JOBS = {
    "typed_ticks": landed.typed_ticks,
    "quarantine_bad_ticks": landed.quarantine_bad_ticks,
    "dedupe_trades": landed.dedupe_trades,
    "duplicate_trade_report": landed.duplicate_trade_report,
    "trade_id_gaps": landed.trade_id_gaps,
    "unknown_symbol_trades": landed.unknown_symbol_trades,
    "trade_rate_per_symbol": landed.trade_rate_per_symbol,
    "late_trades": landed.late_trades,
    "interval_vwap": landed.interval_vwap,
    "interval_vwap_arrival": landed.interval_vwap_arrival,
    "cumulative_vwap": landed.cumulative_vwap,
    "sliding_sums": landed.sliding_sums,
    "window_totals": landed.window_totals,
    "vwap_by_maker_side": landed.vwap_by_maker_side,
    "cross_rate": landed.cross_rate,
    "cross_rate_any_legs": landed.cross_rate_any_legs,
    "combine_vwaps": landed.combine_vwaps,
    "leg_coverage": landed.leg_coverage,
    "cross_vs_direct_spread": landed.cross_vs_direct_spread,
    "maker_volume_per_leg": landed.maker_volume_per_leg,
    "running_stats": landed.running_stats,
    "running_stats_any_legs": landed.running_stats_any_legs,
    "rolling_stddev": landed.rolling_stddev,
    "cross_rate_alerts": landed.cross_rate_alerts,
    "decode_payload": wire.decode_payload,
    "parse_trades_strict": wire.parse_trades_strict,
    "parse_trades_defaulted": wire.parse_trades_defaulted,
    "reject_invalid_messages": wire.reject_invalid_messages,
    "message_quality_daily": wire.message_quality_daily,
    "offset_audit": wire.offset_audit,
    "replay_offset_range": wire.replay_offset_range,
    "merge_trade_feeds": wire.merge_trade_feeds,
    "encode_results": wire.encode_results,
    "published_vwap_hourly": wire.published_vwap_hourly,
    "read_results_latest": wire.read_results_latest,
    "order_fill_summary": market.order_fill_summary,
    "price_jump_trades": market.price_jump_trades,
    "trade_bursts": market.trade_bursts,
    "approx_distinct_orders": market.approx_distinct_orders,
    "approx_price_median": market.approx_price_median,
    "ingest_latency_quantiles": market.ingest_latency_quantiles,
    "usdq_trade_value": market.usdq_trade_value,
    "usdq_volume_daily": market.usdq_volume_daily,
    "top_symbols_by_notional": market.top_symbols_by_notional,
    "route_discovery": market.route_discovery,
    "implied_usdq_values": market.implied_usdq_values,
    "arbitrage_triangles": market.arbitrage_triangles,
    "indirect_market_makers": market.indirect_market_makers,
    "published_vwap_audit": market.published_vwap_audit,
    "accounts_in_two_markets": market.accounts_in_two_markets,
    "account_realised_profit": market.account_realised_profit,
    "dominant_accounts": market.dominant_accounts,
    "price_reversals": market.price_reversals,
    "volume_subtotals": market.volume_subtotals,
    "vwap_revisions": market.vwap_revisions,
    "market_correlation": market.market_correlation,
    "period_price_quantiles": market.period_price_quantiles,
    "trade_sql_view": landed.trade_sql_view,
    "sql_trade_functions": landed.sql_trade_functions,
    "cross_rate_forecast": landed.cross_rate_forecast,
    "ohlcv_bars": landed.ohlcv_bars,
    "trade_catalog": catalog.trade_catalog,
    "decode_results": wire.decode_results,
}
