"""Column expressions shared by the operators (time slots, speeds, bins, geometry)."""
