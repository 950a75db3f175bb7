"""DataFrame-to-DataFrame operators: cleaning, channels, orders, summaries,
RFM segmentation, profiling and chart data."""
