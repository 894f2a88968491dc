"""Readers for the retail tables and the option catalogue / service outputs."""
