"""Column expressions: labels, number formats, time parts and schedules.

Every function takes and returns ``Column`` objects so it stays inside
Catalyst and whole-stage code generation.
"""
