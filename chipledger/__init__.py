"""Spark jobs for a clinic chain's pet microchip registry."""
