"""Column expression builders. Every function returns a pyspark Column (or adds columns
to a DataFrame) and runs JVM-side."""

from stormlens.functions.timeparse import (
    calendar_date, complaint_date, complaint_time, reading_time, roll_over_midnight, slot_minute,
)
from stormlens.functions.codes import weather_flag
from stormlens.functions.numbers import integer_text, plain_decimal, bucket
