"""Measurement limits and reference models of a healthy site, used as baselines for telemetry.

Each model is a frozen dataclass whose defaults describe the standard site; override fields to model another site.
``hour`` is always the time of day in decimal hours. Positive current or power means discharging.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import cos, exp, sin, when

from voltyard.functions.numeric import clamp, strictly_between

# Physical ranges. Devices clip readings to these limits, so a value at a limit may not reflect the true value.
VOLTAGE_LIMITS_V = (2.5, 4.2)
SOC_LIMITS_PERCENT = (0.0, 100.0)
EFFICIENCY_LIMITS_PERCENT = (95.0, 99.5)
TEMPERATURE_LIMITS_C = (-40.0, 125.0)

# A rack is under load when its absolute current exceeds this threshold.
LOAD_THRESHOLD_A = 5.0


@dataclass(frozen=True)
class ClearSkyModel:
    """Clear-sky irradiance, modelled as a half sine wave from sunrise to sunset."""

    peak_w_m2: float = 900.0
    sunrise_hour: float = 6.0
    sunset_hour: float = 18.0

    def irradiance(self, hour: Column) -> Column:
        angle = (
            math.pi
            * (hour - self.sunrise_hour)
            / (self.sunset_hour - self.sunrise_hour)
        )
        is_daylight = strictly_between(hour, self.sunrise_hour, self.sunset_hour)
        return when(is_daylight, self.peak_w_m2 * sin(angle)).otherwise(0.0)


@dataclass(frozen=True)
class DailyTemperatureModel:
    """Air temperature, modelled as a 24-hour sine wave that rises through its mean at ``rising_hour``."""

    mean_c: float = 24.5
    amplitude_c: float = 2.5
    rising_hour: float = 9.5

    def temperature(self, hour: Column) -> Column:
        return self.mean_c + self.amplitude_c * sin(
            math.pi * (hour - self.rising_hour) / 12
        )


@dataclass(frozen=True)
class CurrentPulse:
    """A Gaussian current pulse."""

    peak_a: float
    hour: float
    width_hours: float

    def current(self, hour: Column) -> Column:
        return self.peak_a * exp(-(((hour - self.hour) / self.width_hours) ** 2))


@dataclass(frozen=True)
class DispatchSchedule:
    """Daily schedule with a midday charge and an evening discharge. Racks after the first carry slightly less current."""

    charge: CurrentPulse = CurrentPulse(peak_a=-80.0, hour=12.5, width_hours=2.5)
    discharge: CurrentPulse = CurrentPulse(peak_a=115.0, hour=19.5, width_hours=1.8)
    other_rack_share: float = 0.96
    mw_per_ampere: float = 800 / 200000

    def current(self, hour: Column) -> Column:
        return self.charge.current(hour) + self.discharge.current(hour)

    def rack_current(self, hour: Column, rack_number: Column) -> Column:
        return self.current(hour) * when(rack_number == 1, 1.0).otherwise(
            self.other_rack_share
        )

    def power_mw(self, hour: Column) -> Column:
        return self.current(hour) * self.mw_per_ampere


@dataclass(frozen=True)
class InverterEfficiencyCurve:
    """Inverter efficiency, which decreases quadratically with load."""

    peak_percent: float = 99.2
    load_loss: float = 2.0
    rated_mw: float = 5.0
    limits_percent: tuple[float, float] = EFFICIENCY_LIMITS_PERCENT

    def squared_load(self, power_mw: Column) -> Column:
        return (power_mw / self.rated_mw) ** 2

    def efficiency(self, power_mw: Column) -> Column:
        return clamp(
            self.peak_percent - self.load_loss * self.squared_load(power_mw),
            *self.limits_percent
        )


@dataclass(frozen=True)
class ManufacturingVariation:
    """A module's deviation from nominal, as a deterministic factor from 0 to 1 derived from its position."""

    per_rack: float = 3.14
    per_module: float = 1.618

    def of(self, rack_number: Column, module_number: Column) -> Column:
        return (self.per_rack * rack_number + self.per_module * module_number) % 1.0


@dataclass(frozen=True)
class SocProfile:
    """Piecewise daily state of charge: constant, a quarter-sine rise, a quarter-cosine fall, then constant."""

    morning_percent: float = 40.0
    peak_percent: float = 85.0
    night_percent: float = 30.0
    charge_hour: float = 7.0
    peak_hour: float = 16.0
    night_hour: float = 22.0
    drop_per_module: float = 0.15
    limits_percent: tuple[float, float] = SOC_LIMITS_PERCENT

    def soc(self, hour: Column) -> Column:
        rise = sin(
            (hour - self.charge_hour)
            / (self.peak_hour - self.charge_hour)
            * math.pi
            / 2
        )
        fall = cos(
            (hour - self.peak_hour) / (self.night_hour - self.peak_hour) * math.pi / 2
        )
        return (
            when(hour < self.charge_hour, self.morning_percent)
            .when(
                hour <= self.peak_hour,
                self.morning_percent
                + (self.peak_percent - self.morning_percent) * rise,
            )
            .when(
                hour <= self.night_hour,
                self.night_percent + (self.peak_percent - self.night_percent) * fall,
            )
            .otherwise(self.night_percent)
        )

    def module_soc(
        self, hour: Column, module_number: Column, variation: Column
    ) -> Column:
        return clamp(
            self.soc(hour) - self.drop_per_module * module_number - variation,
            *self.limits_percent
        )


@dataclass(frozen=True)
class VoltageModel:
    """Terminal voltage: open-circuit voltage, linear in state of charge, minus the internal resistance drop."""

    empty_v: float = 3.2
    full_rise_v: float = 0.8
    nominal_ohm: float = 0.010
    variation_ohm: float = 0.006
    limits_v: tuple[float, float] = VOLTAGE_LIMITS_V

    def resistance(self, variation: Column) -> Column:
        return self.nominal_ohm + self.variation_ohm * variation

    def open_circuit_voltage(self, soc_percent: Column) -> Column:
        return self.empty_v + self.full_rise_v * soc_percent / 100

    def voltage(
        self, soc_percent: Column, current_a: Column, resistance_ohm: Column
    ) -> Column:
        return clamp(
            self.open_circuit_voltage(soc_percent) - current_a * resistance_ohm,
            *self.limits_v
        )


@dataclass(frozen=True)
class ThermalModel:
    """Module temperature under resistive heating and cooling to ambient air. Coefficients are per sample."""

    air: DailyTemperatureModel = DailyTemperatureModel(
        mean_c=21.5, amplitude_c=6.5, rising_hour=8.0
    )
    electrical: VoltageModel = VoltageModel()
    heating_c_per_watt: float = 0.05
    nominal_cooling: float = 0.010
    variation_cooling: float = 0.004
    resting_excess_c: float = 1.0
    variation_excess_c: float = 1.5

    def resting_temperature(self, air_c: Column, variation: Column) -> Column:
        return air_c + self.resting_excess_c + self.variation_excess_c * variation

    def next_temperature(
        self, previous_c: Column, current_a: Column, air_c: Column, variation: Column
    ) -> Column:
        heating = (
            self.heating_c_per_watt
            * current_a**2
            * self.electrical.resistance(variation)
        )
        cooling = (self.nominal_cooling + self.variation_cooling * variation) * (
            previous_c - air_c
        )
        return previous_c + heating - cooling
