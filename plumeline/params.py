"""Detection parameters.

Every threshold and time bound of the detection job lives in one frozen object so that
batch jobs, streaming jobs and tests agree on them. Time values are whole seconds.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # leak detection: a reading above the threshold is "high"
    leak_threshold: float = 5000.0
    warning_within: int = 20
    alert_within: int = 20
    # faulty sensors: fault_count anomalies within fault_within seconds
    fault_count: int = 10
    fault_within: int = 60
    fault_factor: float = 5.0
    fault_floor: float = 0.0
    # sliding mean: window and slide in seconds; the baseline uses the same buckets
    window: int = 60
    slide: int = 5
    # tolerated disorder of each feed
    max_delay: int = 10
    # calibration: gain * methane + temp_coeff * temperature
    gain: float = 1.2
    temp_coeff: float = 2.0
    # dashboard freshness
    fresh_within: int = 10
    poll_every: int = 4
    # episode and gap reports
    episode_gap: int = 60
    max_gap: int = 60
    # Width of the time slices that ordered operators use to spread one station's
    # (or one site's) readings over many tasks. A slice is the unit of work for
    # a hot key, so it should hold well under a task's memory at the peak rate.
    chunk_seconds: int = 60
    # Slice width for work ordered by arrival across a whole feed (watermarks): one
    # second of a feed's arrivals is the unit of work there.
    arrival_chunk_seconds: float = 1.0

    @property
    def buckets_per_window(self) -> int:
        return self.window // self.slide


DEFAULT = Params()
