"""Readers of the job's inputs: booking files, the weather topic and published documents."""

from staylens.sources.bookings import (
    AVRO,
    bookings_of_year,
    data_format,
    read_bookings,
    scan_booking_year,
    stream_bookings,
    write_booking_years,
)
from staylens.sources.weather import decode_weather, is_json_object, payload_struct, read_topic

__all__ = [
    "AVRO", "bookings_of_year", "data_format", "decode_weather", "is_json_object", "payload_struct",
    "read_bookings", "read_topic", "scan_booking_year", "stream_bookings", "write_booking_years",
]
