"""Streaming jobs: payment files processed as their arrival notices land."""

from balcao.streaming.payments import (
    process_arrivals,
    process_csv_arrivals,
    read_validated,
    start_payment_csv_stream,
    start_payment_stream,
)

__all__ = [
    "process_arrivals",
    "process_csv_arrivals",
    "read_validated",
    "start_payment_csv_stream",
    "start_payment_stream",
]
