"""salesmart.streaming"""
