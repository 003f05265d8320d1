"""Lazy DataFrame -> DataFrame operators of the rate lake."""
