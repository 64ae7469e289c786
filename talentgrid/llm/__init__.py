"""Operators that turn raw text, pages and chats into training data."""
