"""A grammar of abusive clauses, implemented as a cascade of weighted finite-state transducers over word classes.

A transducer maps a state and an input symbol to a next state, an output symbol and a weight. Each transducer
consumes the previous one's output, and weights are multiplied along a clause. The final transducer emits
``MATCH`` in place of the delimiter that ends an abusive clause.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

Symbol = IntEnum(
    "Symbol",
    "OTHER INSULT HARM INTENT TARGET NEGATION REPORT QUOTE PAUSE STOP LINE THREAT MATCH",
    start=0,
)

_CLAUSE_ENDS = (Symbol.QUOTE, Symbol.PAUSE, Symbol.STOP, Symbol.LINE)
_SCOPE_WORDS = 4
_AIMED = 3.0
_ANNOUNCED = 4.0
_PILED_ON = 1.5
_REPORTED = 0.1

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def step(states: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def arc_table(transducer: Transducer) -> list[list[tuple[int, int, float]]]:
    """Build the transition table for reachable states, indexed by state and input symbol. The start state is 0."""
    state_ids = {transducer.start: 0}
    states = [transducer.start]
    table = []
    for state in states:
        table.append([])
        for symbol in list(Symbol)[: Symbol.LINE + 1]:
            next_state, output, weight = transducer.step(state, symbol)
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            table[-1].append((state_ids[next_state], int(output), weight))
    return table


def abuse_grammar() -> Transducer:
    cascade = [
        Transducer(0, _negation),
        Transducer((0, 0, False), _threat),
        Transducer((0, 0, False), _target),
        Transducer((False, False, False), _reported_speech),
        Transducer(0, _insult),
    ]
    return reduce(compose, cascade)


def _remaining_scope(
    words_left: int, symbol: Symbol, trigger: Symbol, scope_size: int = _SCOPE_WORDS
) -> int:
    """Return the number of words left in the scope of the last ``trigger``. Scope ends at a clause boundary."""
    return (
        scope_size
        if symbol == trigger
        else 0 if symbol in _CLAUSE_ENDS else max(words_left - 1, 0)
    )


def _negation(negated: int, symbol: Symbol) -> Arc:
    """Rewrite negated insult and harm words to ``OTHER``, as in "you are not stupid" or "I would never hurt you"."""
    is_suppressed = negated and symbol in (Symbol.INSULT, Symbol.HARM)
    return (
        _remaining_scope(negated, symbol, Symbol.NEGATION),
        Symbol.OTHER if is_suppressed else symbol,
        1.0,
    )


def _threat(state: tuple[int, int, bool], symbol: Symbol) -> Arc:
    """Emit ``THREAT`` when a harm word targets a person, and upweight stated intent, as in "I will kill you"."""
    intent_scope, harm_scope, has_intent = state
    if harm_scope and symbol == Symbol.TARGET:
        return (0, 0, False), Symbol.THREAT, _ANNOUNCED if has_intent else 1.0
    harm_scope = _remaining_scope(harm_scope, symbol, Symbol.HARM, 2)
    has_intent = (
        intent_scope > 0 if symbol == Symbol.HARM else has_intent and harm_scope > 0
    )
    return (
        (_remaining_scope(intent_scope, symbol, Symbol.INTENT), harm_scope, has_intent),
        symbol,
        1.0,
    )


def _target(state: tuple[int, int, bool], symbol: Symbol) -> Arc:
    """Once per clause, an insult weighs more if it is aimed at someone: "you are a fool", "stupid people"."""
    target_scope, insult_scope, was_targeted = state
    is_targeted = bool(
        target_scope
        and symbol == Symbol.INSULT
        or insult_scope
        and symbol == Symbol.TARGET
    )
    if is_targeted or was_targeted:
        return (
            (0, 0, symbol not in _CLAUSE_ENDS),
            symbol,
            _AIMED if is_targeted else 1.0,
        )
    return (
        (
            _remaining_scope(target_scope, symbol, Symbol.TARGET),
            _remaining_scope(insult_scope, symbol, Symbol.INSULT, 1),
            False,
        ),
        symbol,
        1.0,
    )


def _reported_speech(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Downweight abuse that is quoted or follows a reporting verb in the same sentence, at most once per clause."""
    is_quoted, is_attributed, was_reported = state
    is_reported = (is_quoted or is_attributed) and symbol in (
        Symbol.INSULT,
        Symbol.THREAT,
    )
    next_state = (
        symbol != Symbol.LINE and is_quoted != (symbol == Symbol.QUOTE),
        symbol == Symbol.REPORT
        or is_attributed
        and symbol not in (Symbol.STOP, Symbol.LINE),
        symbol not in _CLAUSE_ENDS and (is_reported or was_reported),
    )
    return next_state, symbol, _REPORTED if is_reported and not was_reported else 1.0


def _insult(n_found: int, symbol: Symbol) -> Arc:
    """Match a clause containing an insult or a threat. The second and third occurrences increase its weight."""
    if symbol in _CLAUSE_ENDS:
        return 0, Symbol.MATCH if n_found else symbol, 1.0
    if symbol in (Symbol.INSULT, Symbol.THREAT) and n_found < 3:
        return n_found + 1, symbol, _PILED_ON if n_found else 1.0
    return n_found, symbol, 1.0
