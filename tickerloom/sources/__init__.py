"""Readers for stored tables, the landing zone and the four feeds' JSON documents."""
