"""DataFrame-to-DataFrame operators over trades, VWAPs and cross rates."""
