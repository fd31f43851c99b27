"""Small edge-case tables for tests. All messages, addresses, links and payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta

# Falls in the hour skipped by New York's daylight saving time transition.
START_TIME = datetime(2025, 3, 9, 2, 30)

# (raw text, expected corpus cleaner output, expected scoring cleaner output)
TEXT_CASES = [
    ("Hello, WORLD!", "hello world", "hello world"),
    ("Visit https://bad.example/x?id=1 now", "visit now", "visit url token now"),
    ("<b>Win</b>cash", "wincash", "win cash"),
    ("Mail bob@example.com today", "mail today", "mail bob example com today"),
    ("a@b c@d @ e", "e", "a b c d e"),
    ("don't pay $100 e-mail", "dont pay email", "don t pay e mail"),
    ('<a href="http://x.example">Click here</a> now', "now", "click here now"),
    ("awwww nice", "a nice", "awwww nice"),
    ("http www. ok", "http ok", "http www ok"),
    ("a<b\nc>d", "ab cd", "a d"),
    ("a<b\rc>d", "ad", "a d"),
    ("x<>y", "xy", "x y"),
    (
        "Return-Path: <> see www.<b>bank</b>.com",
        "returnpath see",
        "return path see www bank com",
    ),
    ("<> http://<br>x", "", "http x"),
    ("if a < b and c > d", "if a d", "if a d"),
    ("www.x.example<unclosed tail", "tail", "url token tail"),
    ("12345 !!!", "", ""),
    ("a\u00a0b", "a b", "a b"),
    ("a\u001fb", "a b", "a b"),
    ("a\u200bb", "ab", "a b"),
    ("Naïve café", "nave caf", "na ve caf"),
    ("\u0130\u212a", "ik", "i k"),
    ("cost $1 \\ <open", "cost open", "cost open"),
    ("", "", ""),
    (None, "", ""),
]

LABELS = {
    1: [
        " SPAM ",
        "Phish",
        "True",
        "1.0",
        "1.7",
        "1.",
        "+1",
        "y\u00a0",
        "\x1fyes",
        "10e-1",
    ],
    0: [
        "ham",
        "Legitimate",
        "0.9",
        ".5",
        "-0.4",
        "Phishing Email",
        None,
        "",
        " ",
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "1__0",
        "_1",
        "1,0",
        "1e30",
        "9223372036854775808",
        "-9223372036854775808",
        "\u0661",
        "\u017fpam",
        "1 1",
    ],
    -1: ["-1", "-1.7"],
    2: ["2"],
    10: ["1_0"],
    100: ["1e2", "1E+2"],
}

INVALID = "Invalid payload"
EMPTY = "Empty email text"
# (payload, expected decoded text, expected error)
PAYLOAD_CASES = [
    ('{"email_text": "Verify now"}', "Verify now", None),
    (' {\n"email_text": "123 !!"}\n', "123 !!", None),
    ('{"email_text": "draft", "email_text": "final"}', "final", None),
    ('{"email_text": 5, "email_text": "text"}', "text", None),
    (
        '{"email_text": "a", "EMAIL_TEXT": 0, "seal": [1], "meta": {"k": 1, "k": 2}}',
        "a",
        None,
    ),
    ('{"email\\u005ftext": "\\ud83d\\udce6 \\"q\\""}', '📦 "q"', None),
    ('{"email_text": "\\u200b"}', "\u200b", None),
    ('{"email_text": "null"}', "null", None),
    ('{"email_text": ""}', "", EMPTY),
    ('{"email_text": " \\t\\n\\u001f\\u3000"}', " \t\n\x1f\u3000", EMPTY),
    *[
        (payload, None, INVALID)
        for payload in [
            None,
            "",
            "null",
            "{}",
            "not json",
            '"text"',
            '[{"email_text": "a"}]',
            '{"email_text": null}',
            '{"email_text": 5}',
            '{"email_text": true}',
            '{"email_text": ["a"]}',
            '{"Email_Text": "a"}',
            '{"data": {"email_text": "a"}}',
            '{"email_text": "a", "email_text": null}',
            "{'email_text': 'a'}",
            '{"email_text": "a",}',
            '{"email_text": "a"',
            '{"email_text": "a"} ok',
            '{"email_text": "a"}]',
            '{"email_text": "a"}, {"email_text": "b"}',
            '{"email_text": "a"}{}',
            '{"email_text": "a\nb"}',
            '{"email_text": "a", "n": NaN}',
            '{"email_text": "a", "n": 01}',
            '{"email_text": "a"},{"seal":"1"}]',
        ]
    ],
]

PHISHING_WORDS = "verify account urgent prize claim password bank now".split()
LEGITIMATE_WORDS = "lunch meeting agenda notes team project weekend this".split()
FILLER_WORDS = "the and you a to of please today".split()
LINKS = [
    "http://Evil.test/a?b",
    "https://bank.example@evil.test:8080/",
    "www.other.test.",
    "http://www.www.x.test",
    "'https://third.test'",
    "http://",
    "www.",
    "http://a@b@c.test#d@e",
    "<http://fourth.test>",
]
DOMAINS = ["Relay.test", "relay.TEST", " relay.test", "É.test", "é.test", None]
SENDING_TIMES = [
    None,
    datetime(1969, 12, 31, 23),
    *(START_TIME + timedelta(days=d) for d in (0, 1, 6, 7, 8, 22)),
]
ATTACHMENTS = [[], None, [None]]


def generate_tables():
    rng = random.Random(7)
    emails = _emails(rng)
    requests = _generate_requests(rng)
    return {
        "emails": emails,
        "label_reviews": _generate_reviews(rng, emails),
        "short_messages": [
            dict(
                msg_id=i,
                category="sms",
                text="caption",
                v1=email["label"],
                v2=email["text"],
            )
            for i, email in enumerate(emails[:30])
        ],
        "desk_reports": [
            dict(
                report_id=i,
                reported_at=START_TIME,
                note=emails[i]["text"],
                flag=flag,
                attachments=ATTACHMENTS[i % 3],
            )
            for i, flag in enumerate(
                [
                    0.0,
                    1.0,
                    -1.7,
                    0.5,
                    None,
                    float("nan"),
                    float("inf"),
                    2.0**63,
                    1e18,
                    1e-5,
                ]
            )
        ],
        "template_emails": [
            dict(row_id=-i, text=text, label=str(i // 90))
            for i, text in enumerate(
                ["Gift", "cards", "", "the gifts card", "boss and bos s", None] * 30
            )
        ],
        "cloud_stop_words": [
            dict(word=word) for word in ("the", "and", "your", "it's")
        ],
        "dataset_files": [],
        "predict_requests": requests,
        "request_feedback": _generate_feedback(rng, requests),
        "saved_models": [
            dict(
                model_id=9,
                released_at=START_TIME + timedelta(minutes=20),
                intercept=0.3,
            ),
            dict(model_id=5, released_at=START_TIME + timedelta(days=1), intercept=0.0),
            dict(
                model_id=-2, released_at=START_TIME + timedelta(days=1), intercept=-0.4
            ),
        ],
        "model_terms": [
            dict(
                model_id=model_id,
                term=term,
                idf=0.0 if term in ("hello", "world") else rng.uniform(1, 5),
                weight=rng.uniform(-1, 1)
                + 2 * (term in PHISHING_WORDS)
                - 2 * (term in LEGITIMATE_WORDS),
            )
            for model_id in (9, 5, -2, 77)
            for term in [
                *rng.sample(PHISHING_WORDS + LEGITIMATE_WORDS + FILLER_WORDS, 20),
                "hello",
                "world",
                "url",
                "neverseen",
            ]
        ],
    }


def _generate_message(rng, is_phishing):
    words = rng.choices(
        (PHISHING_WORDS if is_phishing else LEGITIMATE_WORDS) * 2
        + PHISHING_WORDS
        + LEGITIMATE_WORDS
        + FILLER_WORDS,
        k=rng.randrange(1, 25),
    )
    return " ".join(words + rng.sample(LINKS, rng.choice([0, 0, 0, 1, 2])))


def _emails(rng):
    samples = [(raw, label) for raw, _, _ in TEXT_CASES for label in ("spam", "ham")]
    samples += [
        (_generate_message(rng, label == 1), raw)
        for label, raw_labels in LABELS.items()
        for raw in raw_labels
    ]
    samples += [
        (_generate_message(rng, label), str(label))
        for label in rng.choices([0, 1], k=120)
    ]
    samples += [("Claim your prize, claim it NOW", "phish")] * 100
    row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-200, 800), len(samples) - 2)]
    rng.shuffle(samples)
    return [
        dict(
            row_id=row_id,
            feed=rng.choice(["trap", "Trap", "", None]),
            sender_domain=rng.choice([*DOMAINS, f"{row_id}.test"]),
            sent_at=rng.choice(SENDING_TIMES),
            loaded_at=START_TIME
            + timedelta(
                days=rng.choice([-70, -69, 0, 1, 23, 90]), hours=rng.randrange(24)
            ),
            text=text,
            label=label,
        )
        for row_id, (text, label) in zip(row_ids, samples)
    ]


def _generate_reviews(rng, emails):
    reviews = [
        dict(
            review_id=review_id,
            row_id=rng.choice([email["row_id"] for email in emails[:15]] + [5000]),
            reviewed_at=rng.choice(
                [None, START_TIME, START_TIME + timedelta(minutes=1)]
            ),
            label=rng.choice(["spam", "ham", "2", "junk", None]),
        )
        for review_id in range(60)
    ]
    return reviews + reviews[::7]


def _generate_requests(rng):
    payloads = [payload for payload, _, _ in PAYLOAD_CASES]
    payloads += [json.dumps({"email_text": raw}) for raw, _, _ in TEXT_CASES]
    payloads += [
        json.dumps({"email_text": _generate_message(rng, rng.random() < 0.7)})
        for _ in range(150)
    ]
    requests = []
    for request_id, payload in enumerate(payloads):
        sent_at = START_TIME + timedelta(
            minutes=10 * rng.randrange(25), microseconds=rng.choice([0, 0, 0, 1])
        )
        delay = rng.choice(
            [timedelta(0)] * 3
            + [timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        requests.append(
            dict(
                request_id=request_id,
                caller_id=rng.choice([1, 1, 1, 2, 3, None]),
                sent_at=sent_at if rng.random() < 0.9 else None,
                logged_at=sent_at + delay,
                payload=payload,
            )
        )
    return requests + requests[::9] + [requests[0]] * 100


def _generate_feedback(rng, requests):
    microsecond = timedelta(microseconds=1)
    week = timedelta(days=7)
    delays = (-microsecond, 0 * microsecond, week / 2, week, week + microsecond)
    feedback = [
        dict(
            feedback_id=feedback_id,
            request_id=rng.choice([request["request_id"]] * 8 + [None, 9999]),
            given_at=rng.choice(
                [None, *(request["logged_at"] + delay for delay in delays)]
            ),
            label=rng.choice(["spam", " Y ", "ham", "junk", "2", None]),
        )
        for feedback_id, request in enumerate(rng.choices(requests, k=300))
    ]
    return feedback + feedback[::5]
