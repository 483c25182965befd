"""Vehicle telemetry to trip analytics on Spark.

Raw queue packets are decoded, checked against the fleet register, cleared of
late arrivals, cut into trips at silences of more than fifteen minutes and
summarised per trip (end points, mileage, top speed, idle time and, when
switched on, fuel, urea and electricity used). Idle trips are re-emitted on a
fifteen-minute timer and the emissions are folded into a trip table with a
partial-update upsert. Every step is a DataFrame function; the stateful core
also has a Structured Streaming form.
"""

from tripline.params import TripParams

__all__ = ["TripParams"]
